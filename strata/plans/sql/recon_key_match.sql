-- Row counts of both sides and pairs of the inner key join (repeats multiply, NULL never matches).
WITH p AS (
  SELECT count(*) AS pairs FROM crm_opportunity s JOIN opportunity_silver t ON s.Id = t.opportunity_id
), n AS (
  SELECT (SELECT count(*) FROM crm_opportunity) AS s, (SELECT count(*) FROM opportunity_silver) AS t
)
SELECT 'opportunity' AS entity, n.s AS source_count, n.t AS target_count, p.pairs,
       CASE WHEN n.s = 0 THEN 0.0 ELSE p.pairs / n.s END AS key_match_rate
FROM p, n
