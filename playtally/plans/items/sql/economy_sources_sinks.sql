-- needs: unique_legs
SELECT *, (sum(credits - debits) OVER (PARTITION BY application_cd, resource_cd, action
                                       ORDER BY activity_dt))::BIGINT AS net_to_date
FROM (
    SELECT application_cd, resource_cd, upper(trim(action, ' ')) AS action, activity_dt,
           sum(credits)::BIGINT AS credits, sum(debits)::BIGINT AS debits,
           count(DISTINCT account_id) AS accounts
    FROM unique_legs
    GROUP BY ALL
)
