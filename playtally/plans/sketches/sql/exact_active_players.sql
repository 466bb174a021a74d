-- needs: member_rows
WITH active AS (
    SELECT DISTINCT unnest([application_family, NULL]) AS application_family, account_id,
           activity_dt
    FROM member_rows
), windows AS (
    SELECT DISTINCT application_family, activity_dt, unnest([1, 7, 28]) AS window_days FROM active
)
SELECT windows.*, count(DISTINCT account_id) AS exact
FROM windows
JOIN active ON active.application_family IS NOT DISTINCT FROM windows.application_family
 AND active.activity_dt BETWEEN windows.activity_dt - window_days + 1 AND windows.activity_dt
GROUP BY ALL
