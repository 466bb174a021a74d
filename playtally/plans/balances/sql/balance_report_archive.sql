-- needs: segmented_balances
WITH runs(run_no, today) AS (
    VALUES (1, DATE '2022-07-27'), (2, DATE '2022-08-08'), (3, DATE '2022-08-08'),
           (4, DATE '2022-08-11')
), dates AS (
    SELECT activity_dt, count(*) AS report_rows, count(DISTINCT account_id) AS accounts,
           coalesce(sum(balance_qty), 0)::BIGINT AS balance_total
    FROM segmented_balances
    ANTI JOIN (FROM blacklist WHERE upper(application_family) = 'MAHJONG') USING (account_id)
    WHERE upper(application_family) = 'GAME 1' AND balance_dt = activity_dt
    GROUP BY activity_dt
), loads AS (
    SELECT activity_dt, min(today) AS loaded_dt
    FROM dates JOIN runs ON today - activity_dt BETWEEN 1 AND 90
    GROUP BY activity_dt
)
SELECT run_no, activity_dt, loaded_dt, report_rows, accounts, balance_total
FROM dates JOIN loads USING (activity_dt) JOIN runs ON loaded_dt <= today
