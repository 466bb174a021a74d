-- needs: member_rows, activity_calendar
SELECT application_family, calendar_dt,
       count(DISTINCT account_id) FILTER (calendar_dt = activity_dt) AS dau,
       count(DISTINCT account_id) FILTER (calendar_dt - activity_dt BETWEEN 0 AND 6) AS wau,
       count(DISTINCT account_id) FILTER (calendar_dt - activity_dt BETWEEN 0 AND 27) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM (SELECT *, unnest((SELECT dates FROM activity_calendar)) AS calendar_dt FROM member_rows)
GROUP BY application_family, calendar_dt
