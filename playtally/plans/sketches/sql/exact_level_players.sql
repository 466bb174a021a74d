-- needs: unique_rounds
SELECT ['level', 'location', 'app'][grouping(room_location) + grouping(room_name) + 1] AS grain,
       application_cd, room_location, room_name,
       date_trunc('week', round_start_dt)::DATE AS week_start, count(DISTINCT account_id) AS exact
FROM unique_rounds
WHERE room_name IS NOT NULL AND account_id IS NOT NULL
GROUP BY application_cd, week_start, ROLLUP (room_location, room_name)
