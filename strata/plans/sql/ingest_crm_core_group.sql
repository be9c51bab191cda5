-- crm_core ingest: opportunity reads its external bronze, account lands a snapshot; silver rows
-- are the bronze rows that pass each entity's drop rules.
SELECT 'df-crm-0001' AS dataflow_id, 'opportunity' AS entity, 'crm_opportunity' AS bronze_table,
       'opportunity_silver' AS silver_table, false AS bronze_landed, count(*) AS bronze_rows,
       count(*) FILTER (WHERE AccountId IS NOT NULL) AS silver_rows
FROM crm_opportunity
UNION ALL
SELECT 'df-crm-0002', 'account', 'account_bronze', 'account_silver', true, count(*),
       count(*) FILTER (WHERE coalesce(IsDeleted = false, false))
FROM crm_account
