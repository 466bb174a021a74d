SELECT moves, CASE WHEN moves BETWEEN 0 AND 3 THEN moves::VARCHAR
                   WHEN moves BETWEEN 4 AND 5 THEN '4-5'
                   WHEN moves BETWEEN 6 AND 10 THEN '6-10'
                   WHEN moves IS NOT NULL THEN '11+'
                   ELSE 'Not Informed' END AS moves_label
FROM (SELECT DISTINCT round_moves_stc.remaining AS moves FROM rounds)
