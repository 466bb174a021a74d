-- needs: ordered_rounds
WITH players AS (
    SELECT application_cd, account_id, max(round_start_dt) <= max(last_observed_dt) - 7 AS gone,
           max(lookup_order) FILTER (lookup_order BETWEEN 1 AND 100000) AS furthest
    FROM ordered_rounds
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT application_cd, room_order, count(*) FILTER (furthest >= room_order) AS reached,
       count(*) FILTER (furthest = room_order) AS stopped,
       count(*) FILTER (furthest = room_order AND gone) AS lapsed,
       stopped / nullif(reached, 0) AS stop_rate
FROM (SELECT DISTINCT application_cd, lookup_order AS room_order FROM level_orders)
LEFT JOIN players USING (application_cd)
WHERE room_order BETWEEN 1 AND 100000
GROUP BY application_cd, room_order
