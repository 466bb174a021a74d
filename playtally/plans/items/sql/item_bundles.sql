-- needs: delivered_uses
WITH contents AS (
    SELECT *, count(DISTINCT (account_id, activity_dt)) OVER (PARTITION BY application_cd) AS total,
           count(*) OVER (PARTITION BY application_cd, resource_cd) AS alone
    FROM (
        SELECT DISTINCT application_cd, account_id, activity_dt, resource_cd
        FROM delivered_uses
        WHERE account_id IS NOT NULL
    )
), pairs AS (
    SELECT application_cd, account_id, activity_dt, total, a.resource_cd AS item_a,
           b.resource_cd AS item_b, a.alone / total * b.alone / total AS chance
    FROM contents a
    JOIN contents b USING (application_cd, account_id, activity_dt, total)
    WHERE a.resource_cd < b.resource_cd
), item_sets AS (
    SELECT application_cd, total, item_a, item_b, NULL AS item_c, chance FROM pairs
    UNION ALL
    SELECT application_cd, total, item_a, item_b, resource_cd, chance * alone / total
    FROM pairs
    JOIN contents USING (application_cd, account_id, activity_dt, total)
    WHERE item_b < resource_cd
)
SELECT application_cd, item_a, item_b, item_c, count(*) AS baskets,
       baskets / max(total) AS support, support / max(chance) AS lift
FROM item_sets
GROUP BY application_cd, item_a, item_b, item_c
HAVING baskets >= 2 AND baskets * 100 >= max(total)
