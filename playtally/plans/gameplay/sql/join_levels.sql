-- needs: parsed_rounds
SELECT round_uuid, lookup_order, room_stc.location AS room_location, room_stc.name AS room_name,
       room_order, main_content_ind, coalesce(main_content_ind, 'Side Content') AS churn_content_ind
FROM (SELECT *, unnest(range(deliveries)) FROM parsed_rounds)
