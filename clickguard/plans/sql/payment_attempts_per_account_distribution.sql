-- How many accounts make exactly n payment attempts.
SELECT n, COUNT(*) AS n_keys FROM (
    SELECT account_id, COUNT(attempt_id) AS n FROM payment_attempts GROUP BY account_id)
GROUP BY n
