-- Opportunity rows breaking the Opportunity object's live field definitions, per column and check.
WITH doc AS (
  SELECT body FROM describe_docs WHERE connection = 'crm_main' AND object_name = 'Opportunity'
  ORDER BY fetched_at DESC, doc_id DESC LIMIT 1
), fields AS (
  SELECT json_extract_string(f, '$.name') AS name, json_extract_string(f, '$.type') AS type,
         coalesce(TRY_CAST(json_extract_string(f, '$.nillable') AS BOOLEAN), true) AS nullable,
         TRY_CAST(json_extract_string(f, '$.length') AS INTEGER) AS length,
         coalesce(list_transform(
           list_filter(CAST(json_extract(f, '$.picklistValues') AS JSON[]),
                       lambda p: coalesce(TRY_CAST(json_extract_string(p, '$.active') AS BOOLEAN), false)),
           lambda p: json_extract_string(p, '$.value')), []) AS picks
  FROM (SELECT unnest(CAST(json_extract(body, '$.fields') AS JSON[])) AS f FROM doc
        WHERE json_type(json_extract(body, '$.fields')) = 'ARRAY')
), wide AS (
  SELECT CAST(Id AS VARCHAR) AS Id, CAST(IsDeleted AS VARCHAR) AS IsDeleted, AccountId, Name, StageName,
         CAST(Amount AS VARCHAR) AS Amount, CurrencyIsoCode, CAST(Probability AS VARCHAR) AS Probability,
         CAST(CloseDate AS VARCHAR) AS CloseDate, CAST(IsWon AS VARCHAR) AS IsWon,
         CAST(IsClosed AS VARCHAR) AS IsClosed, LeadSource, Description, OwnerId,
         CAST(CreatedDate AS VARCHAR) AS CreatedDate, CAST(LastModifiedDate AS VARCHAR) AS LastModifiedDate,
         CAST(SystemModstamp AS VARCHAR) AS SystemModstamp
  FROM crm_opportunity
), vals AS (
  SELECT column_name, v FROM wide UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    Id, IsDeleted, AccountId, Name, StageName, Amount, CurrencyIsoCode, Probability, CloseDate, IsWon, IsClosed,
    LeadSource, Description, OwnerId, CreatedDate, LastModifiedDate, SystemModstamp))
), checks AS (
  SELECT name, 'not_nillable' AS kind FROM fields WHERE NOT nullable
  UNION ALL SELECT name, 'too_long' FROM fields
  WHERE type IN ('string', 'textarea', 'picklist', 'url', 'email', 'phone', 'id', 'reference') AND length > 0
  UNION ALL SELECT name, 'not_in_picklist' FROM fields WHERE type = 'picklist' AND len(picks) > 0
)
SELECT c.name AS column_name, c.kind AS "check", count(*) AS checked_rows,
       count(*) FILTER (WHERE CASE c.kind WHEN 'not_nillable' THEN v.v IS NULL
                                          WHEN 'too_long' THEN length(v.v) > f.length
                                          ELSE v.v IS NOT NULL AND NOT list_contains(f.picks, v.v) END) AS violations
FROM checks c JOIN fields f ON f.name = c.name JOIN vals v ON v.column_name = c.name
GROUP BY c.name, c.kind
