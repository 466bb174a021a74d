-- A peak is first reached when a session starts or when the hour does.
WITH spans AS (
    SELECT application_cd, min(session_start_dttm) AS opened, max(session_end_dttm) AS closed
    FROM sessions
    GROUP BY application_cd, account_id, session_uuid
    HAVING closed > opened
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', opened), closed, INTERVAL 1 HOUR)) AS hour_start
    FROM spans
), counted AS (
    SELECT application_cd, hour_start, count(*) AS peak_sessions, peak_dttm
    FROM (
        SELECT DISTINCT application_cd, hour_start, greatest(opened, hour_start) AS peak_dttm
        FROM hours
    )
    JOIN hours USING (application_cd, hour_start)
    WHERE opened <= peak_dttm AND peak_dttm < closed
    GROUP BY ALL
)
FROM counted
QUALIFY row_number() OVER (PARTITION BY application_cd, hour_start
                           ORDER BY peak_sessions DESC, peak_dttm) = 1
