WITH RECURSIVE seen AS (
    SELECT session_uuid, account_id FROM sessions
    UNION
    SELECT session_uuid, account_id FROM rounds
), links AS (
    SELECT DISTINCT a.account_id, b.account_id AS other_id
    FROM seen a
    JOIN seen b USING (session_uuid)
    WHERE a.account_id <> b.account_id
), reached AS (
    SELECT account_id, account_id AS origin
    FROM links
    GROUP BY ALL
    HAVING account_id < min(other_id)
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (account_id)
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) FILTER (barred) OVER (PARTITION BY group_id) AS blacklisted_accounts
FROM (
    SELECT account_id, min(origin) AS group_id,
           account_id IN (SELECT account_id FROM blacklist) AS barred
    FROM reached
    GROUP BY account_id
)
