-- Distinct names of active services, the two aliased names merged into one.
SELECT DISTINCT CASE WHEN service_name IN ('FISH_BUY', 'FISH_HUNTER') THEN 'FISH_BUY_HUNTER'
                     ELSE substring(service_name, 1, 100) END AS service_name
FROM vas_services
WHERE status = 1
