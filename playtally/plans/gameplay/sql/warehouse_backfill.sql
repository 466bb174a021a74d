-- needs: gameplay_report_backfill
SELECT round_start_dt, application_cd,
       sum(report_rows)::BIGINT AS report_rows,
       sum(total_rounds)::BIGINT AS total_rounds,
       sum(in_level_rounds)::BIGINT AS in_level_rounds,
       sum(pre_level_rounds)::BIGINT AS pre_level_rounds,
       count(*) AS level_groups,
       sum(players)::BIGINT AS level_players
FROM (
  SELECT round_start_dt, application_cd, count(*) AS report_rows,
         sum(total_rounds) AS total_rounds, sum(in_level_rounds) AS in_level_rounds,
         sum(pre_level_rounds) AS pre_level_rounds, max(daily_level_players) AS players
  FROM gameplay_report_backfill
  GROUP BY round_start_dt, application_cd, application_family_name, market_cd, payer_ind,
           room_location, room_name, room_order, main_content_ind
)
GROUP BY ALL
