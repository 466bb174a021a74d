-- needs: unique_rounds
SELECT application_cd, short_app_version_val, entry.key AS map_key, count(*) AS entries,
       count(*) FILTER (entry.value IS NULL) AS null_values,
       count(*) FILTER (regexp_full_match(entry.value, '-?\d+(\.\d+)?')) AS number_values,
       count(*) FILTER (regexp_full_match(entry.value, '\[\d+(, *\d+)*\]')) AS list_values,
       entries - null_values - number_values - list_values AS other_values,
       max(length(entry.value))::INT AS max_length, entries / max(release_rounds) AS coverage,
       min(round_start_dt) AS first_dt
FROM (
    SELECT *, count(*) OVER (PARTITION BY application_cd, short_app_version_val) AS release_rounds,
           unnest(map_entries(round_end_map)) AS entry
    FROM unique_rounds
)
GROUP BY application_cd, short_app_version_val, entry.key
