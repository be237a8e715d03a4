-- PL02: daily revenue per active service for every month of the report year and the
-- year before, month subtotals, and changes against last month and last year.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts, subscriber_id, service_name,
                                                                    channel, action, amount) AS arrival
        FROM subscription_events
        WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '$report_prev_year-01-01' AND DATE '$report_year-12-31'
    ) WHERE arrival = 1
),
services AS (
    SELECT DISTINCT CASE WHEN service_name IN ('FISH_BUY', 'FISH_HUNTER') THEN 'FISH_BUY_HUNTER' ELSE substring(service_name, 1, 100) END AS service_name FROM vas_services WHERE status = 1
),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM range(DATE '$report_prev_year-01-01', DATE '$report_next_year-01-01', INTERVAL 1 DAY) t(d)
),
daily AS (
    SELECT CASE WHEN service_name IN ('FISH_BUY', 'FISH_HUNTER') THEN 'FISH_BUY_HUNTER' ELSE substring(service_name, 1, 100) END AS service_name, CAST(ts AS DATE) AS day, sum(amount) AS revenue
    FROM events WHERE amount IS NOT NULL GROUP BY ALL
),
cal AS (
    SELECT s.service_name, d.day, coalesce(r.revenue, 0) AS revenue
    FROM services s CROSS JOIN days d
    LEFT JOIN daily r ON r.service_name = s.service_name AND r.day = d.day
),
labelled AS (
    SELECT service_name, day, revenue, CAST(day(day) AS VARCHAR) AS specific_day FROM cal
    UNION ALL
    SELECT service_name, day, revenue, 'Lũy kế Tháng' FROM cal
    UNION ALL
    SELECT service_name, day, revenue, 'Lũy kế tới ngày' FROM cal WHERE day(day) <= $report_day
),
grid AS (
    SELECT service_name, specific_day,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 1 THEN revenue END) AS DECIMAL(38, 2)) AS cur_01,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 2 THEN revenue END) AS DECIMAL(38, 2)) AS cur_02,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 3 THEN revenue END) AS DECIMAL(38, 2)) AS cur_03,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 4 THEN revenue END) AS DECIMAL(38, 2)) AS cur_04,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 5 THEN revenue END) AS DECIMAL(38, 2)) AS cur_05,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 6 THEN revenue END) AS DECIMAL(38, 2)) AS cur_06,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 7 THEN revenue END) AS DECIMAL(38, 2)) AS cur_07,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 8 THEN revenue END) AS DECIMAL(38, 2)) AS cur_08,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 9 THEN revenue END) AS DECIMAL(38, 2)) AS cur_09,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 10 THEN revenue END) AS DECIMAL(38, 2)) AS cur_10,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 11 THEN revenue END) AS DECIMAL(38, 2)) AS cur_11,
           CAST(sum(CASE WHEN year(day) = $report_year AND month(day) = 12 THEN revenue END) AS DECIMAL(38, 2)) AS cur_12,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 1 THEN revenue END) AS DECIMAL(38, 2)) AS prev_01,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 2 THEN revenue END) AS DECIMAL(38, 2)) AS prev_02,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 3 THEN revenue END) AS DECIMAL(38, 2)) AS prev_03,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 4 THEN revenue END) AS DECIMAL(38, 2)) AS prev_04,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 5 THEN revenue END) AS DECIMAL(38, 2)) AS prev_05,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 6 THEN revenue END) AS DECIMAL(38, 2)) AS prev_06,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 7 THEN revenue END) AS DECIMAL(38, 2)) AS prev_07,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 8 THEN revenue END) AS DECIMAL(38, 2)) AS prev_08,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 9 THEN revenue END) AS DECIMAL(38, 2)) AS prev_09,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 10 THEN revenue END) AS DECIMAL(38, 2)) AS prev_10,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 11 THEN revenue END) AS DECIMAL(38, 2)) AS prev_11,
           CAST(sum(CASE WHEN year(day) = $report_prev_year AND month(day) = 12 THEN revenue END) AS DECIMAL(38, 2)) AS prev_12
    FROM labelled
    GROUP BY ALL
)
SELECT service_name, specific_day,
       CAST(CASE specific_day WHEN 'Lũy kế Tháng' THEN 32 WHEN 'Lũy kế tới ngày' THEN 33
                 ELSE CAST(specific_day AS INTEGER) END AS INTEGER) AS position,
       CAST(coalesce($cur_col, 0) - coalesce($last_month_col, 0) AS DECIMAL(38, 2)) AS mom_delta,
       CASE WHEN coalesce($cur_col, 0) = 0 AND coalesce($last_month_col, 0) = 0 THEN CAST(0 AS DECIMAL(38, 2))
            WHEN coalesce($last_month_col, 0) = 0 THEN CAST(100 AS DECIMAL(38, 2))
            ELSE CAST(sign(coalesce($cur_col, 0) - coalesce($last_month_col, 0)) * sign(coalesce($last_month_col, 0)) * ((abs(CAST((coalesce($cur_col, 0) - coalesce($last_month_col, 0)) * 100 AS HUGEINT)) * 20000 + abs(CAST(coalesce($last_month_col, 0) * 100 AS HUGEINT)))
                      // (2 * abs(CAST(coalesce($last_month_col, 0) * 100 AS HUGEINT)))) AS DECIMAL(30, 0)) * 0.01 END::DECIMAL(38, 2) AS mom_pct,
       CAST(coalesce($cur_col, 0) - coalesce($last_year_col, 0) AS DECIMAL(38, 2)) AS yoy_delta,
       CASE WHEN coalesce($cur_col, 0) = 0 AND coalesce($last_year_col, 0) = 0 THEN CAST(0 AS DECIMAL(38, 2))
            WHEN coalesce($last_year_col, 0) = 0 THEN CAST(100 AS DECIMAL(38, 2))
            ELSE CAST(sign(coalesce($cur_col, 0) - coalesce($last_year_col, 0)) * sign(coalesce($last_year_col, 0)) * ((abs(CAST((coalesce($cur_col, 0) - coalesce($last_year_col, 0)) * 100 AS HUGEINT)) * 20000 + abs(CAST(coalesce($last_year_col, 0) * 100 AS HUGEINT)))
                      // (2 * abs(CAST(coalesce($last_year_col, 0) * 100 AS HUGEINT)))) AS DECIMAL(30, 0)) * 0.01 END::DECIMAL(38, 2) AS yoy_pct,
       cur_01, cur_02, cur_03, cur_04, cur_05, cur_06, cur_07, cur_08, cur_09, cur_10, cur_11, cur_12, prev_01, prev_02, prev_03, prev_04, prev_05, prev_06, prev_07, prev_08, prev_09, prev_10, prev_11, prev_12
FROM grid
