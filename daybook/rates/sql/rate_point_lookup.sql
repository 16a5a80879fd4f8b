SELECT snapshot_date, currency IS NOT NULL AS listed, rate
FROM snapshots LEFT JOIN (SELECT * FROM rates WHERE currency = 'INR') USING (snapshot_date)
