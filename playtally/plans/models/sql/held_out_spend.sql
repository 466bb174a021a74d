-- needs: member_rows
SELECT application_family, account_id,
       max(lifetime_gross_revenue) FILTER (activity_dt <= DATE '2022-07-27') AS revenue_to_date,
       (max(lifetime_gross_revenue) FILTER (activity_dt <= DATE '2022-08-10')
        - revenue_to_date)::DECIMAL(28, 4) AS actual_spend
FROM member_rows
GROUP BY application_family, account_id
HAVING bool_or(activity_dt BETWEEN DATE '2022-07-14' AND DATE '2022-07-27')
   AND revenue_to_date IS NOT NULL
