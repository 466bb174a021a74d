-- needs: unique_legs
-- Gains and matched spends each cover a range of unit numbers; overlapping ranges pair up.
WITH moved AS (
    SELECT application_cd, account_id, resource_cd, operation_moment,
           sum(greatest(credits, 0)) AS gained, sum(greatest(debits, 0)) AS spent
    FROM unique_legs
    WHERE account_id IS NOT NULL AND operation_moment IS NOT NULL AND stocked
      AND (credits > 0 OR debits > 0)
    GROUP BY ALL
), summed AS (
    SELECT *, sum(gained) OVER stock AS gained_to, sum(spent) OVER stock AS spent_to
    FROM moved
    WINDOW stock AS (PARTITION BY application_cd, account_id, resource_cd ORDER BY operation_moment)
), capped AS (
    SELECT *, spent_to - greatest(max(spent_to - gained_to) OVER stock, 0) AS matched_to
    FROM summed
    WINDOW stock AS (PARTITION BY application_cd, account_id, resource_cd ORDER BY operation_moment)
), ranged AS (
    SELECT *, lag(matched_to, 1, 0) OVER stock AS matched_from
    FROM capped
    WINDOW stock AS (PARTITION BY application_cd, account_id, resource_cd ORDER BY operation_moment)
), held AS (
    SELECT application_cd, resource_cd,
           sum((least(g.gained_to, s.matched_to) - greatest(g.gained_to - g.gained, s.matched_from))
               * date_diff('microsecond', g.operation_moment, s.operation_moment)) / 3.6e9 AS hours
    FROM ranged g
    JOIN ranged s USING (application_cd, account_id, resource_cd)
    WHERE least(g.gained_to, s.matched_to) > greatest(g.gained_to - g.gained, s.matched_from)
    GROUP BY ALL
)
SELECT application_cd, resource_cd, sum(matched_to - matched_from)::BIGINT AS matched_units,
       (sum(spent) - matched_units)::BIGINT AS unmatched_units,
       (sum(gained) - matched_units)::BIGINT AS unspent_units,
       max(hours) / nullif(matched_units, 0) AS mean_hours_held
FROM ranged
LEFT JOIN held USING (application_cd, resource_cd)
GROUP BY application_cd, resource_cd
