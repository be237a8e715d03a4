-- Pending customers without any account: one account each is to be opened.
SELECT id AS customer_id FROM crm_customers c
WHERE c.status = '0' AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = c.id)
