-- needs: ordered_rounds
WITH path AS (
    SELECT application_cd, room_order, count(*) AS total_rounds, count(*) FILTER (won) AS wins
    FROM ordered_rounds
    WHERE lookup_order BETWEEN 1 AND 100000
    GROUP BY ALL
), compared AS (
    SELECT here.*, coalesce(sum(near.total_rounds), 0)::BIGINT AS nearby_rounds,
           coalesce(sum(near.wins), 0) AS nearby_wins
    FROM path here
    LEFT JOIN path near ON near.application_cd = here.application_cd
     AND abs(near.room_order - here.room_order) BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT application_cd, room_order, total_rounds, wins / total_rounds AS win_rate, nearby_rounds,
       nearby_wins / nullif(nearby_rounds, 0) AS nearby_win_rate,
       total_rounds >= 20 AND nearby_rounds >= 20
           AND 3 * wins * nearby_rounds < 2 * nearby_wins * total_rounds AS is_spike
FROM compared
