-- Days of the year whose revenue departs from the median of their weekday by more than five times the median distance.
WITH daily AS (
    SELECT CAST(d AS DATE) AS day, coalesce(sum(revenue), 0) AS revenue
    FROM range(DATE '$year-01-01', DATE '$next_year-01-01', INTERVAL 1 DAY) t(d)
    LEFT JOIN revenue_vas ON CAST(created_at AS DATE) = CAST(d AS DATE)
    GROUP BY ALL
),
ranked AS (
    SELECT *, isodow(day) AS weekday, row_number() OVER (PARTITION BY isodow(day) ORDER BY revenue) AS place,
           count(*) OVER (PARTITION BY isodow(day)) AS n FROM daily
),
middle AS (
    SELECT weekday, sum(revenue) / count(*) AS baseline FROM ranked
    WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
),
spread AS (
    SELECT r.*, baseline, row_number() OVER (PARTITION BY weekday ORDER BY abs(revenue - baseline)) AS near
    FROM ranked r JOIN middle USING (weekday)
),
deviations AS (
    SELECT weekday, sum(abs(revenue - baseline)) / count(*) AS deviation FROM spread
    WHERE near IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL
)
SELECT day, CAST(revenue AS DECIMAL(38, 2)) AS revenue, CAST(baseline AS DECIMAL(38, 3)) AS baseline,
       CAST(deviation AS DECIMAL(38, 4)) AS deviation
FROM spread JOIN deviations USING (weekday)
WHERE abs(revenue - baseline) > 5 * deviation
