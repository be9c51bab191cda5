-- Opportunity silver: column rules over the landed bronze, rows with an account kept.
SELECT Id AS opportunity_id, AccountId AS account_id, trim(Name) AS opportunity_name, StageName AS stage,
       Amount AS amount, upper(trim(CurrencyIsoCode)) AS currency, CAST(trunc(Probability) AS INTEGER) AS probability,
       CloseDate AS close_date, IsWon AS is_won, SystemModstamp AT TIME ZONE 'UTC' AS modified_at
FROM crm_opportunity
WHERE AccountId IS NOT NULL
