SELECT DISTINCT transaction_id, user_id, amount, currency, txn_time, amount_in_usd, ingest_date,
       if(null_values OR non_positive_amount OR invalid_currency, 'quarantine', 'loaded')
           AS destination,
       nullif(concat_ws(',', if(null_values, 'null_values', NULL),
                        if(non_positive_amount, 'non_positive_amount', NULL),
                        if(invalid_currency, 'invalid_currency', NULL)), '') AS reasons
FROM checked
