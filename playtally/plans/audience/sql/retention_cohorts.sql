-- needs: member_rows
SELECT application_family, cohort_dt, day_offset, count(*) AS cohort_size,
       count(*) FILTER (list_contains(dates, cohort_dt + day_offset)) AS retained,
       count(*) FILTER (list_max(dates) >= cohort_dt + day_offset) AS retained_later,
       retained / cohort_size AS retention_rate
FROM (
    SELECT application_family, last_observed_dt, min(activity_dt) AS cohort_dt,
           list(activity_dt) AS dates, unnest([1, 3, 7, 14, 30]) AS day_offset
    FROM member_rows
    GROUP BY application_family, account_id, last_observed_dt
)
WHERE cohort_dt + day_offset <= last_observed_dt
GROUP BY application_family, cohort_dt, day_offset
