WITH amounts AS (
    SELECT transaction_id, upper(currency) AS currency, amount
    FROM newest WHERE amount > 0 AND currency IS NOT NULL
)
SELECT transaction_id, currency, amount, q1, q3
FROM amounts JOIN (
    SELECT currency, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM amounts GROUP BY currency
) USING (currency)
WHERE amount > q3 + 3 * (q3 - q1)
