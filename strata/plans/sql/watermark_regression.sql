-- Newly observed marks joined to the stored ones; regressed when the new mark is earlier.
WITH hwm AS (
  SELECT 'crm_core' AS source, 'opportunity' AS entity, 'SystemModstamp' AS cursor_column,
         rtrim(rtrim(strftime(max(SystemModstamp) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS last_value FROM crm_opportunity
  UNION ALL
  SELECT 'crm_core', 'account', 'LastModifiedDate', rtrim(rtrim(strftime(max(LastModifiedDate) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') FROM crm_account
), parsed AS (
  SELECT source, entity, last_value,
         CASE WHEN regexp_matches(trim(last_value), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
              THEN TRY_CAST(replace(trim(last_value), 'Z', '') AS TIMESTAMP) END AS t
  FROM watermarks
), stored AS (
  SELECT source, entity, any_value(last_value) AS last_value, any_value(t) AS t FROM parsed GROUP BY source, entity
)
SELECT h.source, h.entity, s.last_value AS stored_value, h.last_value AS new_value,
       CAST(h.last_value AS TIMESTAMP) < s.t AS regressed
FROM hwm h JOIN stored s ON h.source = s.source AND h.entity = s.entity
WHERE h.last_value IS NOT NULL
