SELECT converted.*, if(passed, 'passed', 'failed') AS validation_status
FROM converted JOIN verdicts USING (ingest_date)
