-- needs: member_balances, activity_calendar
WITH grid AS (
    SELECT *, unnest((SELECT dates FROM activity_calendar)) AS calendar_dt
    FROM (SELECT DISTINCT application_family, resource_cd, account_id FROM member_balances)
), readings AS (
    SELECT application_family, resource_cd, account_id, balance_dttm::DATE AS calendar_dt,
           last(balance_qty ORDER BY balance_dttm, balance_qty) AS held
    FROM member_balances
    GROUP BY ALL
)
SELECT application_family, resource_cd, grid.calendar_dt,
       coalesce(sum(held), 0)::BIGINT AS supply_qty, count(*) FILTER (held > 0) AS holders
FROM grid
ASOF LEFT JOIN readings USING (application_family, resource_cd, account_id, calendar_dt)
GROUP BY ALL
