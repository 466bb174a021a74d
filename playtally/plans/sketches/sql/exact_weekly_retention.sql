-- needs: member_rows
WITH weeks AS (
    SELECT application_family, date_trunc('week', activity_dt)::DATE AS week_start,
           list(DISTINCT account_id) AS accounts
    FROM member_rows
    GROUP BY ALL
)
SELECT application_family, a.week_start, b.week_start AS later_week_start,
       len(a.accounts) AS earlier, len(list_intersect(a.accounts, b.accounts)) AS in_both,
       len(list_distinct(a.accounts || b.accounts)) AS in_either
FROM weeks a
JOIN weeks b USING (application_family)
WHERE a.week_start < b.week_start
