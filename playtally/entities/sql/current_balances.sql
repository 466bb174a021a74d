-- needs: member_balances
SELECT application_family, account_id, resource_cd, balance_qty, balance_dttm
FROM member_balances
QUALIFY row_number() OVER (PARTITION BY application_family, account_id, resource_cd
                           ORDER BY balance_dttm DESC, balance_qty DESC) = 1
