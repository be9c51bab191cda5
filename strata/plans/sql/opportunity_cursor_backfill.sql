-- Silver after merging the latest versions of the opportunity rows newer than the stored mark.
WITH m AS (
  SELECT CASE WHEN regexp_matches(trim(last_value), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$')
              THEN CAST(replace(trim(last_value), 'Z', '') AS TIMESTAMP) END AS mark
  FROM watermarks WHERE source = 'crm_core' AND entity = 'opportunity' LIMIT 1
), newer AS (
  SELECT * FROM crm_opportunity
  WHERE NOT EXISTS (SELECT 1 FROM m) OR (SystemModstamp AT TIME ZONE 'UTC') > (SELECT mark FROM m)
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY Id ORDER BY SystemModstamp DESC, LastModifiedDate DESC, IsDeleted DESC, AccountId DESC NULLS LAST,
      Name DESC, StageName DESC, Amount DESC NULLS LAST, CurrencyIsoCode DESC NULLS LAST,
      Probability DESC NULLS LAST, CloseDate DESC, IsWon DESC, IsClosed DESC, LeadSource DESC NULLS LAST,
      Description DESC NULLS LAST, OwnerId DESC, CreatedDate DESC) AS rn
  FROM newer WHERE Id IS NOT NULL
), cur AS (
  SELECT Id AS opportunity_id, AccountId AS account_id, trim(Name) AS opportunity_name, StageName AS stage,
         Amount AS amount, upper(trim(CurrencyIsoCode)) AS currency, CAST(trunc(Probability) AS INTEGER) AS probability,
         CloseDate AS close_date, IsWon AS is_won, SystemModstamp AS modified_at, IsDeleted AS deleted
  FROM r WHERE rn = 1
)
SELECT opportunity_id, account_id, opportunity_name, stage, amount, currency, probability, close_date, is_won,
       modified_at AT TIME ZONE 'UTC' AS modified_at
FROM cur WHERE NOT deleted AND account_id IS NOT NULL
UNION ALL
SELECT opportunity_id, account_id, opportunity_name, stage, amount, currency, probability, close_date, is_won,
       modified_at AT TIME ZONE 'UTC'
FROM opportunity_silver WHERE opportunity_id NOT IN (SELECT opportunity_id FROM cur)
