-- Keys held by two or more rows of each crm_core bronze table, with distinct full rows among them.
SELECT 'opportunity' AS entity, Id AS key_value, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_opportunity d WHERE d.Id = o.Id)) AS distinct_rows
FROM crm_opportunity o WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'account', Id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_account d WHERE d.Id = a.Id))
FROM crm_account a WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1
