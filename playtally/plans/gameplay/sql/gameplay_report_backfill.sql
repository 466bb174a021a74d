-- needs: metrics_of_all_dates, players_of_all_dates
SELECT m.* EXCLUDE (as_written), daily_level_players
FROM metrics_of_all_dates m
JOIN players_of_all_dates p
  ON (m.application_cd, m.application_family_name, m.market_cd, m.round_start_dt, m.payer_ind,
      m.room_location, m.room_name, m.room_order, m.main_content_ind)
     IS NOT DISTINCT FROM
     (p.application_cd, p.application_family_name, p.market_cd, p.round_start_dt, p.payer_ind,
      p.room_location, p.room_name, p.room_order, p.main_content_ind)
WHERE NOT as_written
