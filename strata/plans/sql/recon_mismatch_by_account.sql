-- Per bronze account: opportunity pairs, pairs and cells that differ, and the row match rate.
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
), flags AS (
  SELECT s_account_id AS account_id,
         CAST(d_account_id AS INTEGER) + CAST(d_opportunity_name AS INTEGER) + CAST(d_stage AS INTEGER)
         + CAST(d_amount AS INTEGER) + CAST(d_currency AS INTEGER) + CAST(d_probability AS INTEGER)
         + CAST(d_close_date AS INTEGER) + CAST(d_is_won AS INTEGER) AS cells
  FROM pairs
)
SELECT account_id, count(*) AS pairs, count(*) FILTER (WHERE cells > 0) AS differing_pairs,
       CAST(sum(cells) AS BIGINT) AS differing_cells, 1 - count(*) FILTER (WHERE cells > 0) / count(*) AS row_match_rate
FROM flags GROUP BY account_id
