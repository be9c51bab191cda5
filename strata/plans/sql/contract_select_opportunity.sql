-- Every opportunity row projected onto the contract columns, in contract order.
SELECT Id, AccountId, Name, StageName, Amount, CurrencyIsoCode, Probability, CloseDate, IsWon, IsDeleted,
       SystemModstamp AT TIME ZONE 'UTC' AS SystemModstamp
FROM crm_opportunity
