-- needs: delivered_uses
WITH daily AS (
    SELECT application_cd, account_id, activity_dt, resource_cd, count(*) AS uses
    FROM delivered_uses
    WHERE first_delivery AND account_id IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT *,
           (SELECT count(DISTINCT a.activity_dt) FROM game_activity a
            WHERE a.application_cd = d.application_cd AND a.account_id = d.account_id
              AND d.activity_dt - a.activity_dt BETWEEN 1 AND 14) AS baseline_days,
           (SELECT coalesce(sum(b.uses), 0)::BIGINT FROM daily b
            WHERE b.application_cd = d.application_cd AND b.account_id = d.account_id
              AND b.resource_cd = d.resource_cd
              AND d.activity_dt - b.activity_dt BETWEEN 1 AND 14) AS baseline_uses
    FROM daily d
)
WHERE uses >= 3 AND baseline_days >= 3 AND uses * baseline_days > 3 * baseline_uses
