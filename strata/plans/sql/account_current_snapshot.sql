-- Latest row per account id (greatest SystemModstamp, then LastModifiedDate); deleted kept.
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY Id ORDER BY SystemModstamp DESC, LastModifiedDate DESC, IsDeleted DESC, Name DESC,
      ParentId DESC NULLS LAST, Industry DESC NULLS LAST, BillingCountry DESC NULLS LAST,
      AnnualRevenue DESC NULLS LAST, NumberOfEmployees DESC NULLS LAST, Website DESC NULLS LAST,
      Rating DESC NULLS LAST, OwnerId DESC, CreatedDate DESC) AS rn
  FROM crm_account WHERE Id IS NOT NULL
)
SELECT Id, IsDeleted, Name, ParentId, Industry, BillingCountry, AnnualRevenue, NumberOfEmployees, Website, Rating,
       OwnerId, CreatedDate AT TIME ZONE 'UTC' AS CreatedDate, LastModifiedDate AT TIME ZONE 'UTC' AS LastModifiedDate,
       SystemModstamp AT TIME ZONE 'UTC' AS SystemModstamp
FROM r WHERE rn = 1
