-- Every active crm_core entity: opportunity against the given silver, account against its rebuilt silver.
WITH src AS (
  SELECT Id AS k, AccountId AS account_id, trim(Name) AS opportunity_name, StageName AS stage, Amount AS amount,
         upper(trim(CurrencyIsoCode)) AS currency, CAST(trunc(Probability) AS INTEGER) AS probability,
         CloseDate AS close_date, IsWon AS is_won
  FROM crm_opportunity
), pairs AS (
  SELECT s.k,
         s.account_id AS s_account_id, t.account_id AS t_account_id,
         s.opportunity_name AS s_opportunity_name, t.opportunity_name AS t_opportunity_name,
         s.stage AS s_stage, t.stage AS t_stage, s.amount AS s_amount, t.amount AS t_amount,
         s.currency AS s_currency, t.currency AS t_currency, s.probability AS s_probability, t.probability AS t_probability,
         s.close_date AS s_close_date, t.close_date AS t_close_date, s.is_won AS s_is_won, t.is_won AS t_is_won,
         s.account_id IS DISTINCT FROM t.account_id AS d_account_id,
         s.opportunity_name IS DISTINCT FROM t.opportunity_name AS d_opportunity_name,
         upper(trim(s.stage)) IS DISTINCT FROM upper(trim(t.stage)) AS d_stage,
         abs(coalesce(s.amount, 0) - coalesce(t.amount, 0)) > 0.01 AS d_amount,
         s.currency IS DISTINCT FROM t.currency AS d_currency,
         s.probability IS DISTINCT FROM t.probability AS d_probability,
         s.close_date IS DISTINCT FROM t.close_date AS d_close_date,
         s.is_won IS DISTINCT FROM t.is_won AS d_is_won
  FROM src s JOIN opportunity_silver t ON s.k = t.opportunity_id
), agg AS (
  SELECT count(*) AS pairs,
         count(*) FILTER (WHERE d_account_id OR d_opportunity_name OR d_stage OR d_amount OR d_currency
                                OR d_probability OR d_close_date OR d_is_won) AS rows_with_diff,
         count(*) FILTER (WHERE d_account_id) + count(*) FILTER (WHERE d_opportunity_name)
         + count(*) FILTER (WHERE d_stage) + count(*) FILTER (WHERE d_amount) + count(*) FILTER (WHERE d_currency)
         + count(*) FILTER (WHERE d_probability) + count(*) FILTER (WHERE d_close_date)
         + count(*) FILTER (WHERE d_is_won) AS cells
  FROM pairs
)
SELECT 'opportunity' AS entity,
       (SELECT count(*) FROM crm_opportunity) AS source_count,
       (SELECT count(*) FROM opportunity_silver) AS target_count,
       CASE WHEN (SELECT count(*) FROM crm_opportunity) = 0 THEN 0.0
            ELSE pairs / (SELECT count(*) FROM crm_opportunity) END AS key_match_rate,
       CASE WHEN pairs = 0 THEN 0.0 ELSE 1 - rows_with_diff / pairs END AS row_match_rate,
       CASE WHEN pairs = 0 THEN 0.0 ELSE 1 - cells / (pairs * 8) END AS attr_match_rate
FROM agg
UNION ALL
SELECT * FROM (
  WITH src AS (
    SELECT Id AS k, trim(Name) AS account_name, ParentId AS parent_id, upper(trim(Industry)) AS industry,
           trim(BillingCountry) AS country, AnnualRevenue AS annual_revenue, NumberOfEmployees AS employees,
           lower(Website) AS website, IsDeleted AS is_deleted, LastModifiedDate AS modified_at
    FROM crm_account
  ), tgt AS (SELECT * FROM src WHERE coalesce(is_deleted = false, false)),
  p AS (
    SELECT lower(s.account_name) IS DISTINCT FROM lower(t.account_name) AS d1,
           s.parent_id IS DISTINCT FROM t.parent_id AS d2, s.industry IS DISTINCT FROM t.industry AS d3,
           s.country IS DISTINCT FROM t.country AS d4,
           abs(coalesce(s.annual_revenue, 0) - coalesce(t.annual_revenue, 0)) > 0.5 AS d5,
           s.employees IS DISTINCT FROM t.employees AS d6, s.website IS DISTINCT FROM t.website AS d7,
           s.is_deleted IS DISTINCT FROM t.is_deleted AS d8, s.modified_at IS DISTINCT FROM t.modified_at AS d9
    FROM src s JOIN tgt t ON s.k = t.k
  ), a AS (
    SELECT count(*) AS pairs, count(*) FILTER (WHERE d1 OR d2 OR d3 OR d4 OR d5 OR d6 OR d7 OR d8 OR d9) AS rows_with_diff,
           count(*) FILTER (WHERE d1) + count(*) FILTER (WHERE d2) + count(*) FILTER (WHERE d3)
           + count(*) FILTER (WHERE d4) + count(*) FILTER (WHERE d5) + count(*) FILTER (WHERE d6)
           + count(*) FILTER (WHERE d7) + count(*) FILTER (WHERE d8) + count(*) FILTER (WHERE d9) AS cells
    FROM p
  )
  SELECT 'account', (SELECT count(*) FROM src), (SELECT count(*) FROM tgt),
         CASE WHEN (SELECT count(*) FROM src) = 0 THEN 0.0 ELSE pairs / (SELECT count(*) FROM src) END,
         CASE WHEN pairs = 0 THEN 0.0 ELSE 1 - rows_with_diff / pairs END,
         CASE WHEN pairs = 0 THEN 0.0 ELSE 1 - cells / (pairs * 9) END
  FROM a
)
