-- needs: member_balances
SELECT application_family, resource_cd, coalesce(payer_ind = 1, false) AS is_payer,
       unnest([50, 90, 99]) AS pct, count(*) AS entries, list(balance_qty) AS balances
FROM member_balances
WHERE balance_dttm::DATE = activity_dt
GROUP BY application_family, resource_cd, is_payer
