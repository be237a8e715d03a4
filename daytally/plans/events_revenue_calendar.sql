-- Revenue grid of $year from charged events: a day's abonnement is its distinct charged subscribers.
WITH events AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ts, subscriber_id, service_name,
                                                                    channel, action, amount) AS arrival
        FROM subscription_events
        WHERE ts IS NOT NULL AND CAST(ts AS DATE) BETWEEN DATE '$year-01-01' AND DATE '$year-12-31'
    ) WHERE arrival = 1
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '$year-01-01', DATE '$next_year-01-01', INTERVAL 1 DAY) t(d)),
charged AS (
    SELECT CAST(ts AS DATE) AS day, sum(amount) AS revenue, count(DISTINCT subscriber_id) AS abonnement
    FROM events WHERE amount IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT d.day, coalesce(c.revenue, 0) AS revenue, c.abonnement
    FROM days d LEFT JOIN charged c ON c.day = d.day
)
SELECT CAST(month(day) AS INTEGER) AS month,
       CAST(sum(CASE WHEN day(day) = 1 THEN revenue END) AS DECIMAL(38, 2)) AS d01,
       CAST(sum(CASE WHEN day(day) = 2 THEN revenue END) AS DECIMAL(38, 2)) AS d02,
       CAST(sum(CASE WHEN day(day) = 3 THEN revenue END) AS DECIMAL(38, 2)) AS d03,
       CAST(sum(CASE WHEN day(day) = 4 THEN revenue END) AS DECIMAL(38, 2)) AS d04,
       CAST(sum(CASE WHEN day(day) = 5 THEN revenue END) AS DECIMAL(38, 2)) AS d05,
       CAST(sum(CASE WHEN day(day) = 6 THEN revenue END) AS DECIMAL(38, 2)) AS d06,
       CAST(sum(CASE WHEN day(day) = 7 THEN revenue END) AS DECIMAL(38, 2)) AS d07,
       CAST(sum(CASE WHEN day(day) = 8 THEN revenue END) AS DECIMAL(38, 2)) AS d08,
       CAST(sum(CASE WHEN day(day) = 9 THEN revenue END) AS DECIMAL(38, 2)) AS d09,
       CAST(sum(CASE WHEN day(day) = 10 THEN revenue END) AS DECIMAL(38, 2)) AS d10,
       CAST(sum(CASE WHEN day(day) = 11 THEN revenue END) AS DECIMAL(38, 2)) AS d11,
       CAST(sum(CASE WHEN day(day) = 12 THEN revenue END) AS DECIMAL(38, 2)) AS d12,
       CAST(sum(CASE WHEN day(day) = 13 THEN revenue END) AS DECIMAL(38, 2)) AS d13,
       CAST(sum(CASE WHEN day(day) = 14 THEN revenue END) AS DECIMAL(38, 2)) AS d14,
       CAST(sum(CASE WHEN day(day) = 15 THEN revenue END) AS DECIMAL(38, 2)) AS d15,
       CAST(sum(CASE WHEN day(day) = 16 THEN revenue END) AS DECIMAL(38, 2)) AS d16,
       CAST(sum(CASE WHEN day(day) = 17 THEN revenue END) AS DECIMAL(38, 2)) AS d17,
       CAST(sum(CASE WHEN day(day) = 18 THEN revenue END) AS DECIMAL(38, 2)) AS d18,
       CAST(sum(CASE WHEN day(day) = 19 THEN revenue END) AS DECIMAL(38, 2)) AS d19,
       CAST(sum(CASE WHEN day(day) = 20 THEN revenue END) AS DECIMAL(38, 2)) AS d20,
       CAST(sum(CASE WHEN day(day) = 21 THEN revenue END) AS DECIMAL(38, 2)) AS d21,
       CAST(sum(CASE WHEN day(day) = 22 THEN revenue END) AS DECIMAL(38, 2)) AS d22,
       CAST(sum(CASE WHEN day(day) = 23 THEN revenue END) AS DECIMAL(38, 2)) AS d23,
       CAST(sum(CASE WHEN day(day) = 24 THEN revenue END) AS DECIMAL(38, 2)) AS d24,
       CAST(sum(CASE WHEN day(day) = 25 THEN revenue END) AS DECIMAL(38, 2)) AS d25,
       CAST(sum(CASE WHEN day(day) = 26 THEN revenue END) AS DECIMAL(38, 2)) AS d26,
       CAST(sum(CASE WHEN day(day) = 27 THEN revenue END) AS DECIMAL(38, 2)) AS d27,
       CAST(sum(CASE WHEN day(day) = 28 THEN revenue END) AS DECIMAL(38, 2)) AS d28,
       CAST(sum(CASE WHEN day(day) = 29 THEN revenue END) AS DECIMAL(38, 2)) AS d29,
       CAST(sum(CASE WHEN day(day) = 30 THEN revenue END) AS DECIMAL(38, 2)) AS d30,
       CAST(sum(CASE WHEN day(day) = 31 THEN revenue END) AS DECIMAL(38, 2)) AS d31,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue,
       CASE WHEN coalesce(sum(abonnement), 0) = 0 THEN CAST(0 AS DECIMAL(38, 6))
            ELSE CAST(sign(sum(revenue)) * ((abs(CAST(sum(revenue) * 100 AS HUGEINT)) * 20000 + sum(abonnement))
                                       // (2 * sum(abonnement))) AS DECIMAL(30, 0)) * 0.000001
       END::DECIMAL(38, 6) AS arpu
FROM daily
GROUP BY month(day)
