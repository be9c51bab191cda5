-- Latest version per opportunity (greatest SystemModstamp, then LastModifiedDate); deleted ones left out.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY Id ORDER BY SystemModstamp DESC, LastModifiedDate DESC, IsDeleted DESC, AccountId DESC NULLS LAST,
      Name DESC, StageName DESC, Amount DESC NULLS LAST, CurrencyIsoCode DESC NULLS LAST,
      Probability DESC NULLS LAST, CloseDate DESC, IsWon DESC, IsClosed DESC, LeadSource DESC NULLS LAST,
      Description DESC NULLS LAST, OwnerId DESC, CreatedDate DESC) AS rn
  FROM crm_opportunity WHERE Id IS NOT NULL
)
SELECT Id, IsDeleted, AccountId, Name, StageName, Amount, CurrencyIsoCode, Probability, CloseDate, IsWon, IsClosed,
       LeadSource, Description, OwnerId, CreatedDate AT TIME ZONE 'UTC' AS CreatedDate,
       LastModifiedDate AT TIME ZONE 'UTC' AS LastModifiedDate, SystemModstamp AT TIME ZONE 'UTC' AS SystemModstamp
FROM r WHERE rn = 1 AND NOT IsDeleted
