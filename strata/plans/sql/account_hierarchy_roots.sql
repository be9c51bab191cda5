-- Each account's ultimate parent by following parent links over the current account rows.
WITH RECURSIVE cur AS (
  SELECT Id, ParentId FROM (
    SELECT Id, ParentId, row_number() OVER (
      PARTITION BY Id ORDER BY SystemModstamp DESC, LastModifiedDate DESC, IsDeleted DESC, Name DESC,
        ParentId DESC NULLS LAST, Industry DESC NULLS LAST, BillingCountry DESC NULLS LAST,
        AnnualRevenue DESC NULLS LAST, NumberOfEmployees DESC NULLS LAST, Website DESC NULLS LAST,
        Rating DESC NULLS LAST, OwnerId DESC, CreatedDate DESC) AS rn
    FROM crm_account WHERE Id IS NOT NULL
  ) WHERE rn = 1
), walk(start, node, depth, path) AS (
  SELECT Id, Id, 0, [Id] FROM cur
  UNION ALL
  SELECT w.start, c.ParentId, w.depth + 1, list_append(w.path, c.ParentId)
  FROM walk w JOIN cur c ON c.Id = w.node
  WHERE c.ParentId IS NOT NULL AND NOT list_contains(w.path, c.ParentId)
    AND c.ParentId IN (SELECT Id FROM cur)
), last AS (
  SELECT start, arg_max(node, depth) AS node, max(depth) AS depth FROM walk GROUP BY start
), judged AS (
  SELECT l.start, l.node, l.depth,
         CASE WHEN c.ParentId IS NULL THEN 'ok'
              WHEN c.ParentId NOT IN (SELECT Id FROM cur) THEN 'broken'
              ELSE 'cycle' END AS status
  FROM last l JOIN cur c ON c.Id = l.node
)
SELECT start AS account_id, CASE WHEN status = 'cycle' THEN NULL ELSE node END AS root_id,
       CAST(CASE WHEN status = 'cycle' THEN NULL ELSE depth END AS INTEGER) AS depth, status
FROM judged
