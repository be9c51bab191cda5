-- Every entity's reconciliation rates next to those of its result before.
WITH t AS (
  SELECT *, lag(key_match_rate) OVER w AS previous_key_match_rate, lag(row_match_rate) OVER w AS previous_row_match_rate,
         lag(attr_match_rate) OVER w AS previous_attr_match_rate
  FROM (SELECT DISTINCT * FROM recon_entity_result)
  WINDOW w AS (PARTITION BY entity ORDER BY created_at, recon_id)
)
SELECT recon_id, entity, created_at AT TIME ZONE 'UTC' AS created_at, key_match_rate, row_match_rate, attr_match_rate,
       previous_key_match_rate, previous_row_match_rate, previous_attr_match_rate,
       coalesce(key_match_rate < previous_key_match_rate, false) OR coalesce(row_match_rate < previous_row_match_rate, false)
       OR coalesce(attr_match_rate < previous_attr_match_rate, false) AS dropped
FROM t
