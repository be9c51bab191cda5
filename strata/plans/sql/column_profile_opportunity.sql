-- Rows, nulls, distinct values and min/max as text of every opportunity column.
WITH t AS (SELECT * FROM crm_opportunity)
SELECT 'Id' AS column_name, count(*) AS rows, count(*) - count(Id) AS nulls, count(DISTINCT Id) AS distinct_values,
       min(Id) AS min_value, max(Id) AS max_value FROM t
UNION ALL SELECT 'IsDeleted', count(*), count(*) - count(IsDeleted), count(DISTINCT IsDeleted), CAST(min(IsDeleted) AS VARCHAR), CAST(max(IsDeleted) AS VARCHAR) FROM t
UNION ALL SELECT 'AccountId', count(*), count(*) - count(AccountId), count(DISTINCT AccountId), min(AccountId), max(AccountId) FROM t
UNION ALL SELECT 'Name', count(*), count(*) - count(Name), count(DISTINCT Name), min(Name), max(Name) FROM t
UNION ALL SELECT 'StageName', count(*), count(*) - count(StageName), count(DISTINCT StageName), min(StageName), max(StageName) FROM t
UNION ALL SELECT 'CurrencyIsoCode', count(*), count(*) - count(CurrencyIsoCode), count(DISTINCT CurrencyIsoCode), min(CurrencyIsoCode), max(CurrencyIsoCode) FROM t
UNION ALL SELECT 'CloseDate', count(*), count(*) - count(CloseDate), count(DISTINCT CloseDate), CAST(min(CloseDate) AS VARCHAR), CAST(max(CloseDate) AS VARCHAR) FROM t
UNION ALL SELECT 'IsWon', count(*), count(*) - count(IsWon), count(DISTINCT IsWon), CAST(min(IsWon) AS VARCHAR), CAST(max(IsWon) AS VARCHAR) FROM t
UNION ALL SELECT 'IsClosed', count(*), count(*) - count(IsClosed), count(DISTINCT IsClosed), CAST(min(IsClosed) AS VARCHAR), CAST(max(IsClosed) AS VARCHAR) FROM t
UNION ALL SELECT 'LeadSource', count(*), count(*) - count(LeadSource), count(DISTINCT LeadSource), min(LeadSource), max(LeadSource) FROM t
UNION ALL SELECT 'Description', count(*), count(*) - count(Description), count(DISTINCT Description), min(Description), max(Description) FROM t
UNION ALL SELECT 'OwnerId', count(*), count(*) - count(OwnerId), count(DISTINCT OwnerId), min(OwnerId), max(OwnerId) FROM t
UNION ALL SELECT 'Amount', count(*), count(*) - count(Amount), count(DISTINCT Amount), CAST(min(Amount) AS VARCHAR), CAST(max(Amount) AS VARCHAR) FROM t
UNION ALL SELECT 'Probability', count(*), count(*) - count(Probability), count(DISTINCT Probability), CAST(min(Probability) AS VARCHAR), CAST(max(Probability) AS VARCHAR) FROM t
UNION ALL SELECT 'CreatedDate', count(*), count(*) - count(CreatedDate), count(DISTINCT CreatedDate),
  rtrim(rtrim(strftime(min(CreatedDate) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.'),
  rtrim(rtrim(strftime(max(CreatedDate) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') FROM t
UNION ALL SELECT 'LastModifiedDate', count(*), count(*) - count(LastModifiedDate), count(DISTINCT LastModifiedDate),
  rtrim(rtrim(strftime(min(LastModifiedDate) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.'),
  rtrim(rtrim(strftime(max(LastModifiedDate) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') FROM t
UNION ALL SELECT 'SystemModstamp', count(*), count(*) - count(SystemModstamp), count(DISTINCT SystemModstamp),
  rtrim(rtrim(strftime(min(SystemModstamp) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.'),
  rtrim(rtrim(strftime(max(SystemModstamp) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') FROM t
