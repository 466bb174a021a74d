-- needs: member_rows
WITH active AS (
    SELECT *, coalesce(lead(activity_dt) OVER (
        PARTITION BY application_family, account_id ORDER BY activity_dt
    ), last_observed_dt + 1) - activity_dt > 7 AS churns
    FROM (SELECT DISTINCT ON (application_family, account_id, activity_dt) * FROM member_rows)
), lives AS (
    SELECT application_family, account_id, bool_or(churns) AS ended,
           (coalesce(min(activity_dt) FILTER (churns), max(activity_dt)) - min(activity_dt))::INT
               AS lifetime_days
    FROM active
    GROUP BY ALL
), life_table AS (
    SELECT application_family, lifetime_days, max(at_risk) AS at_risk,
           count(*) FILTER (ended) AS churned, count(*) FILTER (NOT ended) AS censored
    FROM (
        SELECT *,
               count(*) OVER (PARTITION BY application_family ORDER BY lifetime_days DESC)
                   AS at_risk
        FROM lives
    )
    GROUP BY ALL
)
SELECT *, product(1 - churned / at_risk)
          OVER (PARTITION BY application_family ORDER BY lifetime_days) AS survival
FROM life_table
