-- needs: unique_rounds, delivered_uses, item_catalog
SELECT application_cd, room_location, room_name, resource_group_type_cd,
       count(DISTINCT round_uuid) AS aided_rounds,
       count(DISTINCT round_uuid) FILTER (won) AS aided_wins,
       aided_rounds / max(level_rounds) AS aided_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY application_cd, room_location, room_name) AS level_rounds
    FROM unique_rounds
    WHERE account_id IS NOT NULL AND room_name IS NOT NULL AND round_end_dttm IS NOT NULL
)
JOIN delivered_uses USING (application_cd, account_id)
JOIN item_catalog USING (application_cd, resource_cd)
WHERE round_start_dttm < operation_moment AND operation_moment < round_end_dttm
GROUP BY application_cd, room_location, room_name, resource_group_type_cd
