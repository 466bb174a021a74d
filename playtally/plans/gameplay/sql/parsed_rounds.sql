-- needs: ordered_rounds
WITH texts AS (
    SELECT *,
           round_end_map[MAP {'GAME 1': 'explosiveness', 'GAME 4': 'pieces_cleared'}
                         [application_family]] AS count_text,
           round_end_map[MAP {'GAME 2': 'exploded', 'GAME 3': 'items_cleared_per_move'}
                         [application_family]] AS list_text
    FROM ordered_rounds
), numbers AS (
    SELECT *, try_cast(count_text AS DOUBLE) AS counted,
           [if(regexp_full_match(x, ' *[+-]?\d+ *'), x::DOUBLE, NULL)
            FOR x IN string_split(trim(list_text, '[]'), ',')] AS per_move,
           try_cast(coalesce(round_end_map['shuffle'], '0') AS DOUBLE) AS shuffles,
           try_cast(coalesce(round_end_map['avg_fps'], round_end_map['fps']) AS DOUBLE) AS fps
    FROM texts
)
SELECT *,
       CASE WHEN lookup_order < 1 THEN NULL
            WHEN lookup_order <= 100000 THEN 'Main Content'
            ELSE 'Side Content' END AS main_content_ind,
       if(won AND attempt_num < 200, attempt_num, 0) AS attempts_to_win,
       CASE WHEN isfinite(counted) THEN counted
            WHEN list_count(per_move) = len(per_move) THEN list_sum(per_move) END AS items_cleared,
       if(isfinite(shuffles), shuffles, NULL) AS reshuffle,
       if(isfinite(fps), fps, NULL) AS mean_fps,
       sign(round_seconds_qty) * ((abs(round_seconds_qty) + 30) // 60) / 1000 AS round_duration_min
FROM numbers
