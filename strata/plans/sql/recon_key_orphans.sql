-- Distinct non-NULL keys present on only one side, with that side's row count.
WITH s AS (SELECT Id AS k, count(*) AS n FROM crm_opportunity WHERE Id IS NOT NULL GROUP BY Id),
     t AS (SELECT opportunity_id AS k, count(*) AS n FROM opportunity_silver WHERE opportunity_id IS NOT NULL
           GROUP BY opportunity_id)
SELECT s.k AS key_value, 'source_only' AS side, s.n AS row_count FROM s WHERE s.k NOT IN (SELECT k FROM t)
UNION ALL
SELECT t.k, 'target_only', t.n FROM t WHERE t.k NOT IN (SELECT k FROM s)
