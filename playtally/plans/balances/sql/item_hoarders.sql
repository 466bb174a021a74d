-- needs: current_balances
WITH holders AS (
    FROM current_balances
    ANTI JOIN (SELECT account_id, upper(application_family) AS application_family FROM blacklist)
        USING (account_id, application_family)
    WHERE balance_qty > 0
), typical AS (
    SELECT application_family, resource_cd, sum(balance_qty) AS supply,
           list(balance_qty ORDER BY balance_qty)[(count(*) + 1) // 2] AS median_qty
    FROM holders
    GROUP BY ALL
)
SELECT application_family, account_id, resource_cd, balance_qty, median_qty,
       balance_qty / supply AS supply_share
FROM holders
JOIN typical USING (application_family, resource_cd)
WHERE balance_qty >= 20 AND balance_qty >= 10 * median_qty::HUGEINT
