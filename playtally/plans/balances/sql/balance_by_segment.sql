-- needs: item_balance_report
SELECT activity_dt, resource_cd, payer_desc, vip_nd, level_bucket_desc, count(*) AS accounts,
       sum(held)::BIGINT AS total_qty, avg(held) AS mean_qty, max(held) AS max_qty,
       list(held ORDER BY held)[(count(*) + 1) // 2] AS median_qty
FROM (
    SELECT activity_dt, upper(trim(resource_group_name, ' ')) AS resource_cd, payer_desc, vip_nd,
           level_bucket_desc, account_id, max(balance_qty) AS held
    FROM item_balance_report
    WHERE account_id IS NOT NULL AND resource_group_name IS NOT NULL AND balance_qty IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
