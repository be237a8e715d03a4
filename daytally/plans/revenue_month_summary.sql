-- Month-to-date revenue against the same days of the month before.
WITH t AS (
    SELECT CAST(coalesce(sum(revenue) FILTER (WHERE CAST(created_at AS DATE) BETWEEN DATE '$month_first' AND DATE '$report_date'), 0) AS DECIMAL(38, 2)) AS revenue_mtd,
           CAST(coalesce(sum(revenue) FILTER (WHERE CAST(created_at AS DATE) BETWEEN DATE '$prev_month_first' AND DATE '$prev_month_same_day'), 0) AS DECIMAL(38, 2)) AS revenue_prev_mtd
    FROM revenue_vas
)
SELECT revenue_mtd, revenue_prev_mtd,
       CAST(revenue_mtd - revenue_prev_mtd AS DECIMAL(38, 2)) AS delta,
       CASE WHEN revenue_mtd = 0 AND revenue_prev_mtd = 0 THEN CAST(0 AS DECIMAL(38, 2))
            WHEN revenue_prev_mtd = 0 THEN CAST(100 AS DECIMAL(38, 2))
            ELSE CAST(sign(revenue_mtd - revenue_prev_mtd) * sign(revenue_prev_mtd) * ((abs(CAST((revenue_mtd - revenue_prev_mtd) * 100 AS HUGEINT)) * 20000 + abs(CAST(revenue_prev_mtd * 100 AS HUGEINT)))
                      // (2 * abs(CAST(revenue_prev_mtd * 100 AS HUGEINT)))) AS DECIMAL(30, 0)) * 0.01 END::DECIMAL(38, 2) AS percent_change
FROM t
