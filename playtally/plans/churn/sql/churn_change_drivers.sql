-- needs: d7_churn_report
WITH by_segment AS (
    SELECT application_cd, round_start_dt >= DATE '2022-07-25' AS later, dau, d7_churned,
           unnest(['market_cd', 'payer_ind', 'short_app_version_val', 'main_content_ind',
                   'round_result_cd', 'moves_remaining_group']) AS dimension,
           unnest([market_cd, payer_ind::VARCHAR, short_app_version_val, main_content_ind,
                   round_result_cd, moves_remaining_group]) AS segment
    FROM d7_churn_report
    WHERE round_start_dt BETWEEN DATE '2022-07-18' AND DATE '2022-07-31'
), weeks AS (
    SELECT application_cd, dimension, segment,
           sum(if(later, 0, dau))::BIGINT AS earlier_dau,
           sum(if(later, dau, 0))::BIGINT AS later_dau,
           sum(if(later, 0, d7_churned))::BIGINT AS earlier_churned,
           sum(if(later, d7_churned, 0))::BIGINT AS later_churned
    FROM by_segment
    GROUP BY ALL
), measured AS (
    SELECT *, earlier_dau / sum(earlier_dau) OVER app AS s0,
           later_dau / sum(later_dau) OVER app AS s1,
           earlier_churned / nullif(earlier_dau, 0) AS r0,
           later_churned / nullif(later_dau, 0) AS r1
    FROM weeks
    WINDOW app AS (PARTITION BY application_cd, dimension)
    QUALIFY sum(earlier_dau) OVER app > 0 AND sum(later_dau) OVER app > 0
)
SELECT * EXCLUDE (s0, s1, r0, r1),
       (s1 - s0) * coalesce((r0 + r1) / 2, r0, r1, 0) AS mix_effect,
       coalesce(r1 - r0, 0) * (s0 + s1) / 2 AS rate_effect
FROM measured
