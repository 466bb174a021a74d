SELECT DISTINCT ON (round_uuid) *,
       upper(application_family_name) AS application_family,
       upper(coalesce(room_stc.location, '')) AS room_location,
       upper(room_stc.name) AS room_name,
       regexp_extract(application_version_val, '^[^.]*(\.[^.]*)?') AS short_app_version_val,
       round_result_cd IS NOT DISTINCT FROM 'win' AS won,
       count(*) OVER (PARTITION BY round_uuid) AS deliveries,
       max(round_start_dt) OVER () AS last_observed_dt
FROM rounds
