-- The employee table after applying accepted files in batch order: an existing key
-- takes the updated fields of its last file and keeps its company; a new key takes
-- the company of its first file.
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
rejected AS (
    SELECT DISTINCT batch_id FROM lines WHERE missing_key OR bad_key OR bad_leave
    UNION SELECT batch_id FROM conflicts
),
good AS (
    SELECT DISTINCT batch_id, key, company_name, employee_markme, description, leave_int AS leave
    FROM lines WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
),
last_file AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY key ORDER BY batch_id DESC) = 1),
first_file AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY key ORDER BY batch_id) = 1)
SELECT CAST(coalesce(e.serial_number, l.key) AS DECIMAL(38, 0)) AS serial_number,
       CASE WHEN e.serial_number IS NOT NULL THEN e.company_name ELSE f.company_name END AS company_name,
       CASE WHEN l.key IS NOT NULL THEN l.employee_markme ELSE e.employee_markme END AS employee_markme,
       CASE WHEN l.key IS NOT NULL THEN l.description ELSE e.description END AS description,
       CAST(CASE WHEN l.key IS NOT NULL THEN l.leave ELSE e.leave END AS INTEGER) AS leave
FROM employees e
FULL OUTER JOIN last_file l ON e.serial_number = l.key
LEFT JOIN first_file f ON f.key = l.key
