-- needs: revenue_changes
SELECT application_family, activity_dt, count(*) AS active_accounts,
       count(*) FILTER (change > 0) AS paying_accounts,
       count(*) FILTER (change > 0 AND never_paid) AS first_time_payers,
       sum(if(change > 0, change, 0))::DECIMAL(28, 4) AS revenue,
       sum(if(change < 0, -change, 0))::DECIMAL(28, 4) AS refunds,
       revenue::DOUBLE / active_accounts AS revenue_per_active
FROM revenue_changes
GROUP BY application_family, activity_dt
