WITH spans AS (
    SELECT DISTINCT application_cd, account_id, session_start_dttm AS opened,
           session_end_dttm AS closed
    FROM sessions
    WHERE account_id IS NOT NULL AND session_end_dttm > session_start_dttm
), openings AS (
    SELECT DISTINCT application_cd, account_id, opened
    FROM spans s
    WHERE NOT EXISTS (FROM spans o
                      WHERE o.application_cd = s.application_cd AND o.account_id = s.account_id
                        AND o.opened < s.opened AND s.opened <= o.closed)
), stretches AS (
    SELECT application_cd, account_id, openings.opened, max(closed) AS closed
    FROM spans
    ASOF JOIN openings USING (application_cd, account_id, opened)
    GROUP BY ALL
), pieces AS (
    SELECT *, date_diff('microsecond', greatest(opened, midnight),
                        least(closed, midnight + INTERVAL 1 DAY)) AS micros
    FROM (
        SELECT *, unnest(range(opened::DATE::TIMESTAMP, closed, INTERVAL 1 DAY)) AS midnight
        FROM stretches
    )
)
SELECT application_cd, account_id, midnight::DATE AS calendar_dt, sum(micros) / 1e6 AS play_seconds,
       count(*) AS stretches, max(micros) / 1e6 AS longest_seconds
FROM pieces
GROUP BY ALL
