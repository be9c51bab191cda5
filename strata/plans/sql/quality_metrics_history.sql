-- Every quality rule's pass rate per run, next to the run before that logged the rule.
WITH d AS (
  SELECT DISTINCT run_id, source, entity, action, rule_name, logged_at, passed, failed,
         CASE WHEN passed + failed > 0 THEN passed / (passed + failed) END AS pass_rate
  FROM quality_metrics
)
SELECT run_id, source, entity, action, rule_name, logged_at AT TIME ZONE 'UTC' AS logged_at, passed, failed, pass_rate,
       lag(pass_rate) OVER w AS previous_pass_rate,
       coalesce(failed > 0 AND lag(failed) OVER w = 0, false) AS starts_failing
FROM d
WINDOW w AS (PARTITION BY source, entity, action, rule_name ORDER BY d.logged_at, run_id)
