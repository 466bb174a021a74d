-- needs: delivered_transactions
WITH RECURSIVE trades AS (
    SELECT application_cd, [x FOR x IN legs IF x.debits > 0] AS paying,
           [x FOR x IN legs IF x.credits > 0] AS gaining,
           upper(trim(paying[1].resourceId, ' ')) AS paid,
           upper(trim(gaining[1].resourceId, ' ')) AS bought
    FROM delivered_transactions
    WHERE first_delivery AND len([1 FOR x IN legs IF x.debits > 0 AND x.credits > 0]) = 0
), rates AS (
    SELECT application_cd, paid, bought, sum(paying[1].debits) / sum(gaining[1].credits) AS rate,
           count(DISTINCT bought) OVER (PARTITION BY application_cd) AS longest
    FROM trades
    WHERE len(paying) = 1 AND len(gaining) = 1 AND paid <> bought AND bought <> 'COINS'
    GROUP BY application_cd, paid, bought
), chains AS (
    SELECT application_cd, bought AS resource_cd, 1 AS links, rate AS price
    FROM rates
    WHERE paid = 'COINS'
    UNION ALL
    SELECT rates.application_cd, bought, links + 1, min(price * rate)
    FROM chains
    JOIN rates ON rates.application_cd = chains.application_cd AND paid = resource_cd
    WHERE links < longest
    GROUP BY ALL
)
SELECT application_cd, resource_cd, min(price) AS coin_value, min(links) AS min_trades
FROM chains
GROUP BY ALL
