-- Inserts, updates and deletes that bring the stale opportunity silver up to date.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY Id ORDER BY SystemModstamp DESC, LastModifiedDate DESC, IsDeleted DESC, AccountId DESC NULLS LAST,
      Name DESC, StageName DESC, Amount DESC NULLS LAST, CurrencyIsoCode DESC NULLS LAST,
      Probability DESC NULLS LAST, CloseDate DESC, IsWon DESC, IsClosed DESC, LeadSource DESC NULLS LAST,
      Description DESC NULLS LAST, OwnerId DESC, CreatedDate DESC) AS rn
  FROM crm_opportunity WHERE Id IS NOT NULL
), cur AS (
  SELECT Id AS opportunity_id, AccountId AS account_id, trim(Name) AS opportunity_name, StageName AS stage,
         Amount AS amount, upper(trim(CurrencyIsoCode)) AS currency, CAST(trunc(Probability) AS INTEGER) AS probability,
         CloseDate AS close_date, IsWon AS is_won, SystemModstamp AS modified_at, IsDeleted AS deleted
  FROM r WHERE rn = 1
), per_key AS (
  SELECT s.opportunity_id,
         bool_or(c.opportunity_id IS NOT NULL) AS in_source,
         bool_or(s.account_id IS DISTINCT FROM c.account_id OR s.opportunity_name IS DISTINCT FROM c.opportunity_name
                 OR s.stage IS DISTINCT FROM c.stage OR s.amount IS DISTINCT FROM c.amount
                 OR s.currency IS DISTINCT FROM c.currency OR s.probability IS DISTINCT FROM c.probability
                 OR s.close_date IS DISTINCT FROM c.close_date OR s.is_won IS DISTINCT FROM c.is_won
                 OR s.modified_at IS DISTINCT FROM c.modified_at) AS differs
  FROM opportunity_silver s LEFT JOIN cur c ON s.opportunity_id = c.opportunity_id
  GROUP BY s.opportunity_id
)
SELECT c.opportunity_id, 'insert' AS change FROM cur c
WHERE NOT c.deleted AND c.opportunity_id NOT IN (SELECT opportunity_id FROM per_key)
UNION ALL
SELECT p.opportunity_id, 'delete' FROM per_key p LEFT JOIN cur c ON p.opportunity_id = c.opportunity_id
WHERE c.opportunity_id IS NULL OR c.deleted
UNION ALL
SELECT p.opportunity_id, 'update' FROM per_key p JOIN cur c ON p.opportunity_id = c.opportunity_id
WHERE NOT c.deleted AND p.differs
