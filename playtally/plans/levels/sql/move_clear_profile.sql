-- needs: parsed_rounds
SELECT application_cd, won AS is_win, move_number::INT AS move_number, count(*) AS total_rounds,
       avg(per_move[move_number]) AS mean_cleared,
       avg(list_sum(per_move[:move_number])) AS mean_cleared_so_far
FROM (
    SELECT *, generate_subscripts(per_move, 1) AS move_number
    FROM parsed_rounds
    WHERE regexp_full_match(trim(list_text, '[]'), ' *\d{1,9} *(, *\d{1,9} *)*')
)
GROUP BY ALL
