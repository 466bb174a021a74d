-- needs: facts_of_all_dates
SELECT application_cd, application_family_name, market_cd, round_start_dt, payer_ind, room_location,
       room_name, room_order, main_content_ind, count(DISTINCT account_id) AS daily_level_players
FROM facts_of_all_dates
GROUP BY ALL
