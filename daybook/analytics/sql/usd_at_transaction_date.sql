SELECT transaction_id, amount, t.currency, txn_time, snapshot_date AS rate_date, rate,
       amount / rate AS amount_in_usd
FROM newest AS t
LEFT JOIN rates AS r
  ON upper(t.currency) = r.currency AND rate <> 0 AND snapshot_date <= txn_time::DATE
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY snapshot_date DESC) = 1
