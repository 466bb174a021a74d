SELECT *, MAP {0: 'Non-Payer', 1: 'Payer'}[payer_ind] AS payer_desc,
       coalesce(round(lifetime_gross_revenue, 2) >= 500, false)::INT AS vip_nd,
       CASE WHEN max_level_cd IS NULL THEN 'Others'
            WHEN band = 0 THEN 'No Level'
            WHEN band = len(edges) THEN 'Levels 5000+'
            ELSE format('Levels {} - {}', edges[band] + 1, edges[band + 1]) END AS level_bucket_desc
FROM (
    SELECT *, [0, 60, 120, 180, 500, 1000, 2000, 3000, 4000, 5000] AS edges,
           len([edge FOR edge IN edges IF edge < max_level_cd]) AS band
    FROM account_activity
)
