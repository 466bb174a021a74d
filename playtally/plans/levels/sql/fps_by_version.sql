-- needs: unique_rounds
SELECT application_cd, market_cd, major, minor, count(*) AS total_rounds, avg(fps) AS mean_fps,
       list(fps ORDER BY fps)[(count(*) + 9) // 10] AS p10_fps, avg((fps < 30)::INT) AS slow_share,
       avg(fps) / lag(avg(fps)) OVER (PARTITION BY application_cd, market_cd ORDER BY major, minor)
           AS fps_ratio
FROM (
    SELECT *, coalesce(round_end_map['avg_fps'], round_end_map['fps']) AS fps_text,
           try_cast(fps_text AS DOUBLE) AS fps,
           try_cast(split_part(short_app_version_val, '.', 1) AS INT) AS major,
           try_cast(split_part(short_app_version_val, '.', 2) AS INT) AS minor
    FROM unique_rounds
)
WHERE regexp_full_match(fps_text, '\d+(\.\d+)?') AND fps > 0
  AND regexp_full_match(short_app_version_val, '\d{1,9}\.\d{1,9}')
GROUP BY application_cd, market_cd, major, minor
