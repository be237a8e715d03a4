-- Offending keys of each employee file: missing, malformed or conflicting.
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
conflicts AS (SELECT batch_id, key, n FROM versions WHERE versions > 1)
SELECT batch_id, serial_number, 'missing_key' AS reason, count(*) AS n FROM lines WHERE missing_key GROUP BY ALL
UNION ALL
SELECT batch_id, serial_number, 'bad_key', count(*) FROM lines WHERE bad_key GROUP BY ALL
UNION ALL
SELECT batch_id, CAST(key AS VARCHAR), 'conflicting_key', n FROM conflicts
