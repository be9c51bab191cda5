-- One row per opportunity version (rows of one Id with equal SystemModstamp are one version).
WITH v AS (
  SELECT *, row_number() OVER (
    PARTITION BY Id, SystemModstamp ORDER BY AccountId DESC NULLS LAST, StageName DESC, Amount DESC NULLS LAST,
      CurrencyIsoCode DESC NULLS LAST, Probability DESC NULLS LAST, CloseDate DESC, IsWon DESC, IsDeleted DESC) AS rn
  FROM crm_opportunity WHERE Id IS NOT NULL
), one AS (SELECT * FROM v WHERE rn = 1)
SELECT Id, SystemModstamp AT TIME ZONE 'UTC' AS valid_from,
       lead(SystemModstamp) OVER (PARTITION BY Id ORDER BY SystemModstamp) AT TIME ZONE 'UTC' AS valid_to,
       lead(SystemModstamp) OVER (PARTITION BY Id ORDER BY SystemModstamp) IS NULL AS is_current,
       AccountId, StageName, Amount, CurrencyIsoCode, Probability, CloseDate, IsWon, IsDeleted
FROM one
