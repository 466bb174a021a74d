-- needs: unique_rounds, level_orders
SELECT application_cd, room_location, room_name, coalesce(max(lookup_rows), 0) AS lookup_rows,
       max(lookup_order) AS order_num, count(round_uuid) AS total_rounds,
       count(*) FILTER (room_stc."order" <> lookup_order) AS order_mismatches,
       CASE WHEN max(lookup_rows) IS NULL THEN 'missing'
            WHEN max(lookup_rows) > 1 THEN 'repeated'
            WHEN count(round_uuid) = 0 THEN 'unplayed'
            ELSE 'ok' END AS status
FROM (FROM unique_rounds WHERE room_name IS NOT NULL)
FULL JOIN level_orders USING (application_cd, room_location, room_name)
GROUP BY ALL
