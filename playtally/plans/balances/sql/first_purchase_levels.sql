-- needs: revenue_changes, segmented_activity
SELECT application_family, level_bucket_desc, count(*) AS non_payer_days,
       count(*) FILTER (change > 0) AS first_purchases,
       avg(age_days) FILTER (change > 0) AS mean_age_days,
       avg(change) FILTER (change > 0) AS mean_amount,
       first_purchases / non_payer_days AS conversion_rate
FROM revenue_changes
JOIN (SELECT DISTINCT max_level_cd, level_bucket_desc FROM segmented_activity)
  ON max_level_cd IS NOT DISTINCT FROM level
WHERE never_paid AND change IS NOT NULL
GROUP BY application_family, level_bucket_desc
