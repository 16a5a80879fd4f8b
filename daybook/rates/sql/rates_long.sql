SELECT snapshot_date, currency, rate, coalesce(rate <> 0, false) AS usable FROM rates
