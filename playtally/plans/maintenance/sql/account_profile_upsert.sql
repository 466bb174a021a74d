-- needs: member_rows
SELECT application_family, account_id, min(activity_dt) AS first_dt, max(activity_dt) AS last_dt,
       count(DISTINCT activity_dt) AS active_days, max(max_level_cd) AS max_level_cd,
       coalesce(bool_or(payer_ind = 1), false) AS ever_payer,
       last(lifetime_gross_revenue ORDER BY activity_dt, lifetime_gross_revenue)
           FILTER (lifetime_gross_revenue IS NOT NULL) AS lifetime_gross_revenue,
       last(country_stc.name ORDER BY activity_dt, country_stc.name)
           FILTER (country_stc.name IS NOT NULL) AS country_name
FROM member_rows
GROUP BY application_family, account_id
