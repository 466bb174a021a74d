-- needs: member_rows
WITH ages AS (
    SELECT application_family, account_id, cohort_dt,
           unnest(range(last_dt - cohort_dt + 1))::INT AS age_days
    FROM (
        SELECT application_family, account_id, min(activity_dt) AS cohort_dt,
               max(last_observed_dt) AS last_dt
        FROM member_rows
        GROUP BY ALL
    )
), worth AS (
    SELECT application_family, cohort_dt, age_days,
           greatest(max(lifetime_gross_revenue), 0) AS paid,
           greatest(max(lifetime_gross_revenue) FILTER (activity_dt = cohort_dt), 0) AS at_first
    FROM ages
    JOIN member_rows USING (application_family, account_id)
    WHERE activity_dt <= cohort_dt + age_days
    GROUP BY application_family, account_id, cohort_dt, age_days
)
SELECT application_family, cohort_dt, age_days, count(*) AS cohort_size,
       count(*) FILTER (paid > 0) AS payers, count(*) FILTER (round(paid, 2) >= 500) AS vips,
       sum(paid)::DECIMAL(28, 4) AS revenue, sum(paid - at_first)::DECIMAL(28, 4) AS added_revenue,
       sum(paid)::DOUBLE / count(*) AS value_per_account
FROM worth
GROUP BY ALL
