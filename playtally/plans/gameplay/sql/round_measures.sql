-- needs: parsed_rounds, moves_labels
SELECT round_uuid, attempts_to_win, moves AS moves_remaining_group,
       round_moves_stc.used AS moves_used, items_cleared, reshuffle, mean_fps, round_duration_min,
       moves_label, short_app_version_val
FROM (SELECT *, unnest(range(deliveries)) FROM parsed_rounds)
JOIN moves_labels ON moves IS NOT DISTINCT FROM round_moves_stc.remaining
