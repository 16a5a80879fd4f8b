SELECT ['day_currency', 'day', 'currency', 'total'][grouping(txn_date, code) + 1] AS grain,
       txn_date, code AS currency, count(*) AS n_transactions, count(DISTINCT user_id) AS n_users,
       count(*) - count(amount_in_usd) AS n_unconverted,
       coalesce(sum(amount_in_usd), 0) AS revenue_usd
FROM (SELECT *, txn_time::DATE AS txn_date, upper(currency) AS code FROM newest)
WHERE txn_date IS NOT NULL AND code IS NOT NULL
GROUP BY CUBE (txn_date, code)
HAVING count(*) > 0
