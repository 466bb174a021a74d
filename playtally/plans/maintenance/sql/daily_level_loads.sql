-- needs: unique_rounds
-- The daily level table twice: as loaded overnight, and complete with its late rounds.
SELECT round_start_dt, application_cd, room_location, room_name, count(*) AS total_rounds,
       count(*) FILTER (won) AS wins, count(DISTINCT account_id) AS players, complete
FROM (SELECT *, unnest([false, true]) AS complete FROM unique_rounds)
WHERE room_name IS NOT NULL AND (complete OR received_dttm < TIMESTAMP '2022-08-08')
GROUP BY ALL
