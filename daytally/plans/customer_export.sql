-- The exported customer table, read back: every row unchanged.
SELECT id, status, display_name, segment, created_at, note FROM crm_customers
