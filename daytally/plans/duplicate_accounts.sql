-- Customers holding more than one account.
SELECT customer_id, count(*) AS n_accounts FROM accounts GROUP BY customer_id HAVING count(*) > 1
