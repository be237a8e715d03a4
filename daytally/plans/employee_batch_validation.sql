-- Each employee file: line count, whether it may load, and the first failed check.
WITH lines AS (
    SELECT *,
           serial_number IS NULL OR serial_number = '' AS missing_key,
           NOT (serial_number IS NULL OR serial_number = '')
               AND NOT (regexp_full_match(serial_number, '[0-9]+') AND length(ltrim(serial_number, '0')) <= 38) AS bad_key,
           leave IS NOT NULL AND NOT (regexp_full_match(leave, '[0-9]+') AND TRY_CAST(leave AS INTEGER) IS NOT NULL) AS bad_leave,
           CASE WHEN regexp_full_match(serial_number, '[0-9]+') AND length(ltrim(serial_number, '0')) <= 38
                THEN CAST(serial_number AS DECIMAL(38, 0)) END AS key,
           CASE WHEN regexp_full_match(leave, '[0-9]+') THEN TRY_CAST(leave AS INTEGER) END AS leave_int
    FROM employee_feed
),
versions AS (
    SELECT batch_id, key, count(*) AS n,
           count(DISTINCT (company_name, employee_markme, description, coalesce(CAST(leave_int AS VARCHAR), leave))) AS versions
    FROM lines WHERE key IS NOT NULL GROUP BY batch_id, key
),
conflicts AS (SELECT batch_id, key, n FROM versions WHERE versions > 1),
checks AS (
    SELECT batch_id, count(*) AS n_lines,
           bool_or(missing_key) AS missing_key, bool_or(bad_key) AS bad_key, bool_or(bad_leave) AS bad_leave,
           batch_id IN (SELECT batch_id FROM conflicts) AS conflicting_key
    FROM lines GROUP BY batch_id
)
SELECT batch_id, n_lines,
       NOT (missing_key OR bad_key OR bad_leave OR conflicting_key) AS accepted,
       CASE WHEN missing_key THEN 'missing_key' WHEN bad_key THEN 'bad_key'
            WHEN bad_leave THEN 'bad_leave' WHEN conflicting_key THEN 'conflicting_key' END AS reason
FROM checks
