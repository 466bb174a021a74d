-- first_delivery is false for the transactions of an activity row that repeats an earlier one.
SELECT application_cd, account_id, activity_dt, first_delivery, item.action AS action,
       item.dateTime AS operation_moment, item.actions AS legs
FROM (
    SELECT *, unnest(resource_action_lst) AS item
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY application_cd, account_id, activity_dt, resource_action_lst
        ) = 1 AS first_delivery
        FROM game_activity
    )
)
