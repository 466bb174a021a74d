-- needs: unique_rounds
SELECT application_cd, round_start_dt, days_late, count(*) AS total_rounds,
       sum(deliveries - 1)::BIGINT AS extra_copies, max(complete_share) AS complete_share
FROM (
    SELECT *, greatest(received_dttm::DATE - round_start_dt, 0)::INT AS days_late,
           cume_dist() OVER (PARTITION BY application_cd, round_start_dt ORDER BY days_late)
               AS complete_share
    FROM unique_rounds
)
GROUP BY ALL
