SELECT application_cd, account_id, count(*) AS exact,
       (sum(count(*)) OVER (PARTITION BY application_cd))::BIGINT AS app_rows
FROM rounds
WHERE account_id IS NOT NULL
GROUP BY application_cd, account_id
