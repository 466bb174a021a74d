-- needs: unique_legs
WITH players AS (
    SELECT live_event_id,
           count(*) FILTER (activity_dt BETWEEN start_dt AND end_dt) AS event_player_days,
           count(*) FILTER (start_dt - activity_dt BETWEEN 1 AND 7) AS baseline_player_days
    FROM live_events
    JOIN (SELECT DISTINCT application_cd, account_id, activity_dt FROM game_activity)
         USING (application_cd)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
), spending AS (
    SELECT live_event_id, resource_cd,
           sum(if(activity_dt >= start_dt AND debits > 0, debits, 0))::BIGINT AS event_debits,
           sum(if(activity_dt < start_dt AND debits > 0, debits, 0))::BIGINT AS baseline_debits
    FROM live_events
    JOIN unique_legs USING (application_cd)
    WHERE account_id IS NOT NULL
      AND activity_dt BETWEEN start_dt - 7 AND greatest(end_dt, start_dt - 1)
    GROUP BY ALL
)
SELECT live_event_id, resource_cd, event_player_days, baseline_player_days, event_debits,
       baseline_debits,
       event_debits / nullif(event_player_days, 0)
           / nullif(baseline_debits / nullif(baseline_player_days, 0), 0) AS lift
FROM spending
JOIN players USING (live_event_id)
