-- needs: delivered_transactions
SELECT application_cd, account_id, activity_dt, action, operation_moment,
       upper(trim(leg.resourceId, ' ')) AS resource_cd,
       coalesce(leg.credits, 0) AS credits, coalesce(leg.debits, 0) AS debits,
       upper(leg."group".usage) IS DISTINCT FROM 'IMMEDIATE' AS stocked
FROM (SELECT *, unnest(legs) AS leg FROM delivered_transactions WHERE first_delivery)
WHERE leg.resourceId IS NOT NULL
