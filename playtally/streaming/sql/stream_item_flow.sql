-- needs: unique_legs
SELECT application_cd, resource_cd, date_trunc('hour', operation_moment) AS hour_start,
       count(*) AS legs, sum(credits)::BIGINT AS credits, sum(debits)::BIGINT AS debits
FROM unique_legs
ANTI JOIN blacklist USING (account_id)
WHERE operation_moment IS NOT NULL
GROUP BY ALL
