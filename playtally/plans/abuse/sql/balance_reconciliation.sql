-- needs: member_balances, unique_legs
WITH readings AS (
    SELECT application_family, account_id, resource_cd, balance_dttm,
           lag(balance_dttm) OVER stock AS previous_dttm,
           max(balance_qty) - lag(max(balance_qty)) OVER stock AS balance_change
    FROM member_balances
    WHERE balance_dttm >= TIMESTAMP '2022-06-30'
    GROUP BY application_family, account_id, resource_cd, balance_dttm
    WINDOW stock AS (PARTITION BY application_family, account_id, resource_cd ORDER BY balance_dttm)
), ledger AS (
    FROM unique_legs
    JOIN (SELECT DISTINCT application_cd, upper(application_family_name) AS family FROM games)
        USING (application_cd)
    WHERE stocked
), compared AS (
    SELECT r.*, coalesce(sum(credits - debits), 0)::BIGINT AS ledger_change
    FROM readings r
    LEFT JOIN ledger l ON family = r.application_family AND l.account_id = r.account_id
     AND l.resource_cd = r.resource_cd
     AND previous_dttm < operation_moment AND operation_moment <= balance_dttm
    GROUP BY ALL
)
SELECT *, balance_change - ledger_change AS unexplained_qty
FROM compared
WHERE unexplained_qty <> 0
