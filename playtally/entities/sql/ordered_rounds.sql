-- needs: unique_rounds, level_orders
SELECT *, coalesce(lookup_order, room_stc."order") AS room_order
FROM unique_rounds
LEFT JOIN level_orders USING (application_cd, room_location, room_name)
