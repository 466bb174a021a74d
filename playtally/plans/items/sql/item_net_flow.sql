-- needs: unique_legs
SELECT application_cd, account_id, activity_dt, resource_cd, sum(credits)::BIGINT AS credits,
       sum(debits)::BIGINT AS debits, sum(credits - debits)::BIGINT AS net_flow
FROM unique_legs
GROUP BY ALL
