-- Customers waiting for activation: status exactly '0'.
SELECT id FROM crm_customers WHERE status = '0'
