-- needs: current_balances
SELECT application_family, account_id, last_dt, silent_days, revenue,
       (revenue >= 500)::INT AS vip_nd, balance_qty AS coins,
       row_number() OVER (PARTITION BY application_family ORDER BY revenue DESC, account_id)
           AS revenue_rank
FROM (
    SELECT application_family, account_id, max(activity_dt) AS last_dt,
           min(last_observed_dt - activity_dt)::INT AS silent_days,
           round(max(lifetime_gross_revenue), 2)::DECIMAL(18, 2) AS revenue
    FROM member_rows
    GROUP BY ALL
)
LEFT JOIN (FROM current_balances WHERE resource_cd = 'COINS') USING (application_family, account_id)
ANTI JOIN (SELECT account_id, upper(application_family) AS application_family FROM blacklist)
    USING (account_id, application_family)
WHERE silent_days >= 7 AND revenue > 0
