-- needs: delivered_uses, item_catalog
SELECT application_cd, activity_dt, resource_group_type_cd,
       count(*) FILTER (in_level) AS in_level_uses,
       count(*) FILTER (in_session AND NOT in_level) AS in_session_uses,
       count(*) FILTER (NOT in_session AND NOT in_level) AS outside_uses
FROM (
    SELECT *,
           EXISTS (FROM rounds r
                   WHERE r.application_cd = u.application_cd AND r.account_id = u.account_id
                     AND round_start_dttm < operation_moment
                     AND operation_moment < round_end_dttm) AS in_level,
           EXISTS (FROM sessions s
                   WHERE s.application_cd = u.application_cd AND s.account_id = u.account_id
                     AND session_start_dttm <= operation_moment
                     AND operation_moment <= session_end_dttm) AS in_session
    FROM delivered_uses u
    WHERE first_delivery
)
JOIN item_catalog USING (application_cd, resource_cd)
GROUP BY ALL
