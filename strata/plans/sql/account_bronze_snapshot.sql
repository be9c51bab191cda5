-- The whole account raw table narrowed to the contract columns.
SELECT Id, Name, ParentId, Industry, BillingCountry, AnnualRevenue, NumberOfEmployees, Website, Rating, IsDeleted,
       LastModifiedDate AT TIME ZONE 'UTC' AS LastModifiedDate
FROM crm_account
