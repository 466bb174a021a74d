-- needs: member_rows
SELECT application_family, account_id, activity_dt, payer_ind,
       upper(trim(entry."group".name, ' ')) AS resource_cd,
       entry.balance AS balance_qty, entry.dateTime AS balance_dttm
FROM (SELECT *, unnest(balance_lst) AS entry FROM member_rows)
WHERE entry."group".name IS NOT NULL AND entry.balance IS NOT NULL AND entry.dateTime IS NOT NULL
