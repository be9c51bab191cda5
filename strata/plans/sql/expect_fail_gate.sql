-- Fail rules per active entity and the transformed rows violating any of them.
SELECT 'df-crm-0001' AS dataflow_id, 'opportunity' AS entity, 1 AS fail_rules,
       count(*) FILTER (WHERE Id IS NULL) AS violations, count(*) FILTER (WHERE Id IS NULL) > 0 AS blocked
FROM crm_opportunity
UNION ALL SELECT 'df-crm-0002', 'account', 0, 0, false
UNION ALL SELECT 'df-ptn-0001', 'partner_orders', 0, 0, false
