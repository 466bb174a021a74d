WITH seen AS (
    SELECT DISTINCT application_cd, account_id, round_start_dt,
           unnest(if(received_dttm < TIMESTAMP '2022-08-08', ['first', 'final'], ['final'])) AS run
    FROM rounds
    WHERE DATE '2022-08-07' - round_start_dt BETWEEN 0 AND 21 AND account_id IS NOT NULL
      AND upper(application_family_name) IN ('GAME 1', 'GAME 2', 'GAME 3', 'GAME 4')
), flagged AS (
    SELECT *, lead(round_start_dt, 1, DATE '2022-08-08') OVER (
        PARTITION BY run, application_cd, account_id ORDER BY round_start_dt
    ) - round_start_dt > 7 AS churns
    FROM seen
)
SELECT application_cd, round_start_dt, count(early.run) AS first_dau, count(*) AS final_dau,
       count(*) FILTER (early.churns) AS first_churned,
       count(*) FILTER (late.churns) AS final_churned,
       count(*) FILTER (early.churns AND NOT late.churns) AS false_churns
FROM (FROM flagged WHERE run = 'final') late
LEFT JOIN (FROM flagged WHERE run = 'first') early
    USING (application_cd, account_id, round_start_dt)
GROUP BY ALL
