-- needs: ordered_rounds, moves_labels, d7_churn_report
WITH closing AS (
    SELECT *
    FROM ordered_rounds
    WHERE DATE '2022-08-06' - round_start_dt BETWEEN 0 AND 21
      AND application_family IN ('GAME 1', 'GAME 2', 'GAME 3', 'GAME 4')
    QUALIFY row_number() OVER (PARTITION BY application_cd, account_id, round_start_dt
                               ORDER BY round_start_dttm DESC, round_uuid DESC) = 1
), flagged AS (
    SELECT *, lead(round_start_dt, 1, DATE '2022-08-07') OVER (
        PARTITION BY application_cd, account_id ORDER BY round_start_dt
    ) - round_start_dt > 7 AS churns
    FROM closing
), old_layout AS (
    SELECT DATE '2022-08-06' AS date_to_process, round_start_dt, application_cd,
           application_family_name AS application_family, market_cd,
           coalesce(lookup_order BETWEEN 1 AND 100000, false) AS main_content_ind,
           short_app_version_val, round_result_cd, moves_label AS moves_remaining_group, payer_ind,
           count(account_id) AS dau, count(*) FILTER (churns) AS d7_churned
    FROM flagged
    JOIN moves_labels ON moves IS NOT DISTINCT FROM round_moves_stc.remaining
    GROUP BY ALL
), served AS (
    SELECT 'orc' AS served_format,
           (SELECT string_agg(column_name, ',' ORDER BY column_name)
            FROM (DESCRIBE FROM old_layout)) AS served_columns,
           max(date_to_process) AS served_dt, count(*) AS report_rows,
           sum(dau) AS dau, sum(d7_churned) AS d7_churned
    FROM old_layout
    UNION ALL
    SELECT 'parquet',
           (SELECT string_agg(column_name, ',' ORDER BY column_name)
            FROM (DESCRIBE FROM d7_churn_report)),
           max(date_to_process), count(*), sum(dau), sum(d7_churned)
    FROM d7_churn_report
)
SELECT run_no, status, served_format, served_columns, served_dt, report_rows,
       coalesce(dau, 0)::BIGINT AS dau, coalesce(d7_churned, 0)::BIGINT AS d7_churned
FROM (VALUES (1, 'published', 'orc'), (2, 'failed', 'orc'), (3, 'published', 'parquet'))
    AS runs(run_no, status, served_format)
JOIN served USING (served_format)
