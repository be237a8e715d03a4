-- Every account with what the repair does to it.
SELECT account_id, customer_id, opened_at,
       CASE WHEN customer_id NOT IN (SELECT id FROM crm_customers) THEN 'no_customer'
            WHEN row_number() OVER (PARTITION BY customer_id ORDER BY opened_at, account_id) = 1 THEN 'kept'
            ELSE 'surplus' END AS outcome
FROM accounts
