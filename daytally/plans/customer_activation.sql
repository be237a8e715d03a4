-- The customer table after activation: pending customers become active.
SELECT id, CASE WHEN status = '0' THEN '1' ELSE status END AS status, display_name, segment, created_at, note
FROM crm_customers
