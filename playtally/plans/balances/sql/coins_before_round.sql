-- needs: unique_rounds, member_balances
SELECT round_uuid, application_cd, r.account_id, round_start_dttm, round_result_cd, coins,
       coins_dttm
FROM unique_rounds r
ASOF LEFT JOIN (
    SELECT application_family, account_id, balance_dttm AS coins_dttm, max(balance_qty) AS coins
    FROM member_balances
    WHERE resource_cd = 'COINS'
    GROUP BY ALL
) c ON c.application_family = r.application_family AND c.account_id = r.account_id
   AND round_start_dttm >= coins_dttm
