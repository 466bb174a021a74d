SELECT application_cd, upper(coalesce(location_name, '')) AS room_location,
       upper(room_name) AS room_name, min(order_num) AS lookup_order, count(*) AS lookup_rows
FROM levels
WHERE room_name IS NOT NULL
GROUP BY ALL
