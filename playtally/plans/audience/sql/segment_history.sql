-- needs: member_rows
WITH states AS (
    SELECT application_family, account_id, activity_dt,
           coalesce(bool_or(payer_ind = 1), false) AS is_payer,
           coalesce(bool_or(round(lifetime_gross_revenue, 2) >= 500), false) AS is_vip,
           max(len([edge FOR edge IN [0, 60, 120, 180, 500, 1000, 2000, 3000, 4000, 5000]
                    IF edge < max_level_cd])) FILTER (max_level_cd IS NOT NULL)::INT AS level_band
    FROM member_rows
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY application_family, account_id ORDER BY activity_dt)
            - row_number() OVER (PARTITION BY application_family, account_id, is_payer, is_vip,
                                 level_band ORDER BY activity_dt) AS run
    FROM states
)
SELECT application_family, account_id, min(activity_dt) AS valid_from,
       lead(min(activity_dt)) OVER (PARTITION BY application_family, account_id
                                    ORDER BY min(activity_dt)) AS valid_to,
       is_payer, is_vip, level_band, count(*) AS active_days
FROM runs
GROUP BY application_family, account_id, is_payer, is_vip, level_band, run
