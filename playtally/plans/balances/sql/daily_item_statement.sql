-- needs: member_balances, unique_legs
WITH flows AS (
    SELECT application_family, account_id, resource_cd, operation_moment::DATE AS calendar_dt,
           sum(credits) AS gained, sum(debits) AS spent
    FROM unique_legs
    JOIN (
        SELECT DISTINCT application_cd, upper(application_family_name) AS application_family
        FROM games
        WHERE application_family_name IS NOT NULL
    ) USING (application_cd)
    WHERE stocked AND account_id IS NOT NULL AND operation_moment IS NOT NULL
    GROUP BY ALL
), closings AS (
    SELECT application_family, account_id, resource_cd, balance_dttm::DATE AS calendar_dt,
           last(balance_qty ORDER BY balance_dttm, balance_qty) AS closing_qty
    FROM member_balances
    GROUP BY ALL
), dated AS (
    SELECT application_family, account_id, resource_cd, calendar_dt,
           coalesce(gained, 0)::BIGINT AS credits, coalesce(spent, 0)::BIGINT AS debits
    FROM flows
    FULL JOIN closings USING (application_family, account_id, resource_cd, calendar_dt)
)
SELECT dated.*, closing_qty
FROM dated
ASOF LEFT JOIN closings USING (application_family, account_id, resource_cd, calendar_dt)
