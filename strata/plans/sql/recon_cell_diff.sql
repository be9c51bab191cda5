-- One row per joined opportunity pair and compared column, values as text before normalizing.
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
), cells AS (
  SELECT k AS key_value, 'account_id' AS column_name, d_account_id AS differs,
         CAST(s_account_id AS VARCHAR) AS source_value, CAST(t_account_id AS VARCHAR) AS target_value FROM pairs
  UNION ALL SELECT k, 'opportunity_name', d_opportunity_name, s_opportunity_name, t_opportunity_name FROM pairs
  UNION ALL SELECT k, 'stage', d_stage, s_stage, t_stage FROM pairs
  UNION ALL SELECT k, 'amount', d_amount, CAST(s_amount AS VARCHAR), CAST(t_amount AS VARCHAR) FROM pairs
  UNION ALL SELECT k, 'currency', d_currency, s_currency, t_currency FROM pairs
  UNION ALL SELECT k, 'probability', d_probability, CAST(s_probability AS VARCHAR), CAST(t_probability AS VARCHAR) FROM pairs
  UNION ALL SELECT k, 'close_date', d_close_date, CAST(s_close_date AS VARCHAR), CAST(t_close_date AS VARCHAR) FROM pairs
  UNION ALL SELECT k, 'is_won', d_is_won, CAST(s_is_won AS VARCHAR), CAST(t_is_won AS VARCHAR) FROM pairs
)
SELECT key_value, column_name, differs, source_value, target_value FROM cells
