-- Account references of the partner feed as written, with the CRM account each one means.
WITH refs AS (
  SELECT json_extract_string(CASE WHEN json_valid(line) THEN line END, '$.account_ref') AS account_ref, count(*) AS bronze_rows
  FROM landed_files
  WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END
  GROUP BY 1
), ids AS (
  SELECT DISTINCT Id FROM crm_account WHERE Id IS NOT NULL
), near AS (
  SELECT lower(trim(Id)) AS k, count(*) AS n, min(Id) AS Id FROM ids GROUP BY 1
)
SELECT account_ref,
       CASE WHEN ids.Id IS NOT NULL THEN 'exact' WHEN n = 1 THEN 'normalized' WHEN n > 1 THEN 'ambiguous' ELSE 'none' END
         AS match_type,
       coalesce(ids.Id, CASE WHEN n = 1 THEN near.Id END) AS account_id, bronze_rows
FROM refs LEFT JOIN ids ON ids.Id = account_ref LEFT JOIN near ON k = lower(trim(account_ref))
WHERE account_ref IS NOT NULL
