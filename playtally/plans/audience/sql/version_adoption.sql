-- needs: closing_rounds
SELECT application_cd, round_start_dt, short_app_version_val, count(*) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY application_cd, round_start_dt) AS share
FROM closing_rounds
GROUP BY application_cd, round_start_dt, short_app_version_val
