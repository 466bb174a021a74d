-- needs: unique_rounds, dashboard_apps
WITH reports AS (
    SELECT upper(application_family_name) AS application_family, session_dt AS round_start_dt,
           account_id, session_uuid,
           if(session_end_dttm >= session_start_dttm, session_start_dttm, NULL) AS began,
           if(session_end_dttm >= session_start_dttm, session_end_dttm, NULL) AS ended
    FROM sessions SEMI JOIN dashboard_apps USING (application_cd)
), marked AS (
    SELECT *, began > max(ended) OVER (
        PARTITION BY application_family, round_start_dt, account_id, session_uuid
        ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) OR began IS NULL AS after_gap
    FROM reports
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY application_family, round_start_dt, account_id, session_uuid
        ORDER BY began NULLS LAST
    ) AS stretch
    FROM marked
), stretches AS (
    SELECT application_family, round_start_dt, account_id, session_uuid,
           min(began) AS began, max(ended) AS ended
    FROM numbered
    GROUP BY application_family, round_start_dt, account_id, session_uuid, stretch
)
SELECT round_uuid, max(began) FILTER (began <= round_start_dttm) AS opened,
       max(ended) FILTER (began <= round_start_dttm) AS closed
FROM unique_rounds
SEMI JOIN dashboard_apps USING (application_cd)
JOIN stretches USING (application_family, round_start_dt, account_id, session_uuid)
GROUP BY round_uuid
