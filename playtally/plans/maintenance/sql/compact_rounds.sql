-- A date needs one file as long as it has at most two million rows.
SELECT round_start_dt, count(*) AS row_count, count(DISTINCT round_uuid) AS distinct_rounds,
       count(DISTINCT account_id) AS accounts,
       sum(coalesce(cardinality(round_end_map), 0))::BIGINT AS map_entries,
       max(received_dttm) AS last_received_dttm, ceil(count(*) / 2000000)::BIGINT AS file_count
FROM rounds
GROUP BY ALL
