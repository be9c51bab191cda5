-- Non-NULL opportunity account references that match no landed account id.
SELECT AccountId AS account_id, count(*) AS opportunity_rows, count(DISTINCT Id) AS opportunities
FROM crm_opportunity
WHERE AccountId IS NOT NULL AND AccountId NOT IN (SELECT Id FROM crm_account WHERE Id IS NOT NULL)
GROUP BY AccountId
