-- needs: unique_rounds, unique_legs, member_rows
WITH families AS (
    SELECT DISTINCT application_cd, upper(application_family_name) AS family
    FROM games
    WHERE application_family_name IS NOT NULL
), played AS (
    SELECT family, account_id, round_start_dt AS activity_dt, count(*) AS n_rounds,
           count(*) FILTER (won) AS n_wins, 'rounds' AS first_feed
    FROM unique_rounds JOIN families USING (application_cd)
    GROUP BY ALL
), reported AS (
    SELECT family, account_id, session_dt AS activity_dt,
           count(DISTINCT session_uuid) AS n_sessions, 'sessions' AS second_feed
    FROM sessions JOIN families USING (application_cd)
    GROUP BY ALL
), traded AS (
    SELECT family, account_id, activity_dt, sum(credits) AS gained, sum(debits) AS spent,
           'game_activity' AS third_feed
    FROM (SELECT DISTINCT application_cd, account_id, activity_dt FROM game_activity)
    LEFT JOIN (FROM unique_legs WHERE resource_cd = 'COINS')
        USING (application_cd, account_id, activity_dt)
    JOIN families USING (application_cd)
    GROUP BY ALL
), states AS (
    SELECT application_family AS family, account_id, activity_dt, max(max_level_cd) AS max_level_cd,
           max(lifetime_gross_revenue) AS lifetime_gross_revenue, bool_or(payer_ind = 1) AS paying,
           'account_activity' AS fourth_feed
    FROM member_rows
    GROUP BY ALL
)
SELECT family AS application_family, account_id, activity_dt,
       coalesce(n_rounds, 0) AS total_rounds, coalesce(n_wins, 0) AS wins,
       coalesce(n_sessions, 0) AS sessions, coalesce(gained, 0)::BIGINT AS coins_gained,
       coalesce(spent, 0)::BIGINT AS coins_spent, max_level_cd, lifetime_gross_revenue,
       coalesce(paying, false) AS is_payer,
       concat_ws(',', first_feed, second_feed, third_feed, fourth_feed) AS feeds
FROM played
FULL JOIN reported USING (family, account_id, activity_dt)
FULL JOIN traded USING (family, account_id, activity_dt)
FULL JOIN states USING (family, account_id, activity_dt)
WHERE account_id IS NOT NULL
