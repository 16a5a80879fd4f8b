SELECT ingest_date,
       unnest(['null_values', 'non_positive_amount', 'invalid_currency']) AS rule_name,
       unnest([
           count(*) FILTER (null_values),
           count(*) FILTER (non_positive_amount),
           count(*) FILTER (invalid_currency)
       ]) AS n_rows,
       count(*) AS n_checked, if(passed, 'passed', 'failed') AS verdict
FROM (SELECT DISTINCT * FROM checked) JOIN verdicts USING (ingest_date)
GROUP BY ingest_date, passed
