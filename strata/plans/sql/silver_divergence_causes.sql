-- Every opportunity silver row, judged by the bronze versions that carry its own stamp.
WITH v AS (
  SELECT t.rowid AS row_no,
         bool_or(s.AccountId IS NOT DISTINCT FROM t.account_id
                 AND trim(s.Name) IS NOT DISTINCT FROM t.opportunity_name
                 AND upper(trim(s.StageName)) IS NOT DISTINCT FROM upper(trim(t.stage))
                 AND abs(coalesce(s.Amount, 0) - coalesce(t.amount, 0)) <= 0.01
                 AND upper(trim(s.CurrencyIsoCode)) IS NOT DISTINCT FROM t.currency
                 AND CAST(trunc(s.Probability) AS INTEGER) IS NOT DISTINCT FROM t.probability
                 AND s.CloseDate IS NOT DISTINCT FROM t.close_date AND s.IsWon IS NOT DISTINCT FROM t.is_won) AS agrees
  FROM (SELECT row_number() OVER () AS rowid, * FROM opportunity_silver) t
  JOIN crm_opportunity s ON s.Id = t.opportunity_id AND s.SystemModstamp = t.modified_at
  GROUP BY t.rowid
), newest AS (
  SELECT Id, max(SystemModstamp) AS stamp FROM crm_opportunity GROUP BY Id
)
SELECT t.opportunity_id, t.modified_at AT TIME ZONE 'UTC' AS modified_at,
       CASE WHEN v.row_no IS NULL THEN 'unknown' WHEN NOT v.agrees THEN 'altered'
            WHEN n.stamp > t.modified_at THEN 'stale' ELSE 'current' END AS cause
FROM (SELECT row_number() OVER () AS rowid, * FROM opportunity_silver) t
LEFT JOIN v ON v.row_no = t.rowid
LEFT JOIN newest n ON n.Id = t.opportunity_id
