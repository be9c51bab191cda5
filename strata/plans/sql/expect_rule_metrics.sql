-- Passed and violating transformed rows of every quality rule of the active crm_core and
-- partner_feed entities, before any drop (false and NULL violate).
WITH opp AS (
  SELECT Id AS opportunity_id, AccountId AS account_id, CAST(trunc(Probability) AS INTEGER) AS probability
  FROM crm_opportunity
), acc AS (
  SELECT AnnualRevenue AS annual_revenue, trim(BillingCountry) AS country, IsDeleted AS is_deleted FROM crm_account
), obj AS (
  SELECT line FROM landed_files
  WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END
), ptn AS (
  SELECT CAST(json_extract_string(line, '$.order_ref') AS BIGINT) AS order_id,
         lower(trim(json_extract_string(line, '$.status'))) AS status,
         CASE WHEN regexp_matches(trim(json_extract_string(line, '$.event_time')), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
              THEN TRY_CAST(trim(json_extract_string(line, '$.event_time')) AS TIMESTAMPTZ)
              ELSE timezone('UTC', TRY_CAST(trim(json_extract_string(line, '$.event_time')) AS TIMESTAMP)) END AS event_time
  FROM obj
)
SELECT 'df-crm-0001' AS dataflow_id, 'warn' AS action, 'probability_in_range' AS rule_name,
       count(*) FILTER (WHERE coalesce(probability BETWEEN 0 AND 100, false)) AS passed,
       count(*) FILTER (WHERE NOT coalesce(probability BETWEEN 0 AND 100, false)) AS failed FROM opp
UNION ALL SELECT 'df-crm-0001', 'drop', 'has_account', count(*) FILTER (WHERE account_id IS NOT NULL),
       count(*) FILTER (WHERE account_id IS NULL) FROM opp
UNION ALL SELECT 'df-crm-0001', 'fail', 'has_id', count(*) FILTER (WHERE opportunity_id IS NOT NULL),
       count(*) FILTER (WHERE opportunity_id IS NULL) FROM opp
UNION ALL SELECT 'df-crm-0002', 'warn', 'revenue_not_negative', count(*) FILTER (WHERE coalesce(annual_revenue >= 0, false)),
       count(*) FILTER (WHERE NOT coalesce(annual_revenue >= 0, false)) FROM acc
UNION ALL SELECT 'df-crm-0002', 'warn', 'has_country',
       count(*) FILTER (WHERE coalesce(country IS NOT NULL AND country <> '', false)),
       count(*) FILTER (WHERE NOT coalesce(country IS NOT NULL AND country <> '', false)) FROM acc
UNION ALL SELECT 'df-crm-0002', 'drop', 'not_deleted', count(*) FILTER (WHERE coalesce(is_deleted = false, false)),
       count(*) FILTER (WHERE NOT coalesce(is_deleted = false, false)) FROM acc
UNION ALL SELECT 'df-ptn-0001', 'warn', 'has_event_time', count(*) FILTER (WHERE event_time IS NOT NULL),
       count(*) FILTER (WHERE event_time IS NULL) FROM ptn
UNION ALL SELECT 'df-ptn-0001', 'drop', 'has_order', count(*) FILTER (WHERE order_id IS NOT NULL),
       count(*) FILTER (WHERE order_id IS NULL) FROM ptn
UNION ALL SELECT 'df-ptn-0001', 'drop', 'known_status',
       count(*) FILTER (WHERE coalesce(status IN ('created', 'paid', 'shipped', 'cancelled', 'refunded'), false)),
       count(*) FILTER (WHERE NOT coalesce(status IN ('created', 'paid', 'shipped', 'cancelled', 'refunded'), false))
FROM ptn
