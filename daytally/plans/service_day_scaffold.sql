-- Every active service with every day label '1' to '31'.
WITH services AS (
    SELECT DISTINCT CASE WHEN service_name IN ('FISH_BUY', 'FISH_HUNTER') THEN 'FISH_BUY_HUNTER'
                         ELSE substring(service_name, 1, 100) END AS service_name
    FROM vas_services WHERE status = 1
)
SELECT s.service_name, CAST(d.i AS VARCHAR) AS specific_day
FROM services s CROSS JOIN range(1, 32) d(i)
