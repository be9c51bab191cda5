-- Account silver: column rules over the bronze snapshot, rows with is_deleted = false kept.
SELECT Id AS account_id, trim(Name) AS account_name, ParentId AS parent_id, upper(trim(Industry)) AS industry,
       trim(BillingCountry) AS country, AnnualRevenue AS annual_revenue, NumberOfEmployees AS employees,
       lower(Website) AS website, IsDeleted AS is_deleted, LastModifiedDate AT TIME ZONE 'UTC' AS modified_at
FROM crm_account
WHERE coalesce(IsDeleted = false, false)
