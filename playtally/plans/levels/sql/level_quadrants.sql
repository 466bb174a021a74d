-- needs: d7_churn_report, gameplay_report_backfill
WITH players AS (
    SELECT application_cd, room_order, sum(dau) AS dau, sum(d7_churned) AS d7_churned
    FROM d7_churn_report
    WHERE main_content_ind = 'Main Content' AND DATE '2022-08-07' - round_start_dt BETWEEN 7 AND 21
    GROUP BY ALL
), played AS (
    SELECT application_cd, room_order, sum(total_rounds) AS total_rounds,
           sum(in_level_rounds + pre_level_rounds) AS item_rounds
    FROM gameplay_report_backfill
    WHERE main_content_ind = 'Main Content' AND DATE '2022-08-07' - round_start_dt BETWEEN 7 AND 21
    GROUP BY ALL
), judged AS (
    SELECT *, d7_churned * sum(dau) OVER app > dau * sum(d7_churned) OVER app AS loses,
           item_rounds * sum(total_rounds) OVER app > total_rounds * sum(item_rounds) OVER app
               AS sells
    FROM players JOIN played USING (application_cd, room_order)
    WHERE dau > 0
    WINDOW app AS (PARTITION BY application_cd)
)
SELECT application_cd, room_order, dau::BIGINT AS dau, d7_churned::BIGINT AS d7_churned,
       total_rounds::BIGINT AS total_rounds, item_rounds::BIGINT AS item_rounds,
       d7_churned / dau AS churn_rate, item_rounds / total_rounds AS item_rate,
       if(loses, if(sells, 'paywall', 'blocker'), if(sells, 'earner', 'quiet')) AS quadrant
FROM judged
