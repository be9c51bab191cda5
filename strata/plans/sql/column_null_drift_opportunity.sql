-- Null rate of every opportunity column in the last 30 days of SystemModstamp against earlier rows.
WITH t AS (
  SELECT *, SystemModstamp > (SELECT max(SystemModstamp) FROM crm_opportunity) - INTERVAL 30 DAY AS recent
  FROM crm_opportunity
), rates AS (
SELECT 'Id' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND Id IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND Id IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'IsDeleted' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND IsDeleted IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND IsDeleted IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'AccountId' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND AccountId IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND AccountId IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'Name' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND Name IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND Name IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'StageName' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND StageName IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND StageName IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'Amount' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND Amount IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND Amount IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'CurrencyIsoCode' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND CurrencyIsoCode IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND CurrencyIsoCode IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'Probability' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND Probability IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND Probability IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'CloseDate' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND CloseDate IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND CloseDate IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'IsWon' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND IsWon IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND IsWon IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'IsClosed' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND IsClosed IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND IsClosed IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'LeadSource' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND LeadSource IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND LeadSource IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'Description' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND Description IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND Description IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'OwnerId' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND OwnerId IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND OwnerId IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'CreatedDate' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND CreatedDate IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND CreatedDate IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
UNION ALL
SELECT 'LastModifiedDate' AS column_name,
       count(*) FILTER (WHERE NOT recent) AS earlier_rows,
       count(*) FILTER (WHERE NOT recent AND LastModifiedDate IS NULL) / nullif(count(*) FILTER (WHERE NOT recent), 0) AS earlier_null_rate,
       count(*) FILTER (WHERE recent) AS recent_rows,
       count(*) FILTER (WHERE recent AND LastModifiedDate IS NULL) / nullif(count(*) FILTER (WHERE recent), 0) AS recent_null_rate
FROM t
)
SELECT *, recent_null_rate - earlier_null_rate AS null_rate_change,
       coalesce(recent_null_rate - earlier_null_rate > 0.05, false) AS flagged
FROM rates
