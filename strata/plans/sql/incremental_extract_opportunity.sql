-- Opportunity rows newer than the stored crm_core opportunity mark (every row without a mark).
WITH m AS (
  SELECT CAST(replace(trim(last_value), 'Z', '') AS TIMESTAMP) AS mark
  FROM watermarks WHERE source = 'crm_core' AND entity = 'opportunity' LIMIT 1
)
SELECT Id, IsDeleted, AccountId, Name, StageName, Amount, CurrencyIsoCode, Probability, CloseDate, IsWon, IsClosed,
       LeadSource, Description, OwnerId, CreatedDate AT TIME ZONE 'UTC' AS CreatedDate,
       LastModifiedDate AT TIME ZONE 'UTC' AS LastModifiedDate, SystemModstamp AT TIME ZONE 'UTC' AS SystemModstamp
FROM crm_opportunity
WHERE NOT EXISTS (SELECT 1 FROM m) OR (SystemModstamp AT TIME ZONE 'UTC') > (SELECT mark FROM m)
