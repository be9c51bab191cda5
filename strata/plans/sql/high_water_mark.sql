-- Each crm_core entity's greatest cursor value over its bronze, as text (UTC, trailing zeros dropped).
WITH hwm AS (
  SELECT 'crm_core' AS source, 'opportunity' AS entity, 'SystemModstamp' AS cursor_column,
         rtrim(rtrim(strftime(max(SystemModstamp) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS last_value FROM crm_opportunity
  UNION ALL
  SELECT 'crm_core', 'account', 'LastModifiedDate', rtrim(rtrim(strftime(max(LastModifiedDate) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') FROM crm_account
)
SELECT * FROM hwm WHERE last_value IS NOT NULL
