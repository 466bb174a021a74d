SELECT application_cd, round_start_dt, count(*) AS rows_before,
       count(*) FILTER (barred) AS rows_removed, count(*) FILTER (NOT barred) AS rows_after,
       count(DISTINCT account_id) FILTER (barred) AS accounts_removed
FROM (
    SELECT *, EXISTS (FROM blacklist b
                      WHERE b.account_id = r.account_id
                        AND upper(application_family) = upper(application_family_name)) AS barred
    FROM rounds r
)
GROUP BY ALL
