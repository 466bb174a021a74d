-- needs: delivered_transactions
SELECT application_cd, account_id, activity_dt, first_delivery, action, operation_moment,
       upper(trim(leg.resourceId, ' ')) AS resource_cd
FROM (
    SELECT *, unnest(legs) AS leg,
           len([1 FOR x IN legs IF x.credits > 0 AND x."group".usage = 'IMMEDIATE']) > 0 AS at_once
    FROM delivered_transactions
    WHERE upper(action) IN ('BUYWITHGAMECURRENCY', 'USE')
)
WHERE if(at_once, leg.credits > 0, leg.debits > 0 AND leg.credits = 0)
