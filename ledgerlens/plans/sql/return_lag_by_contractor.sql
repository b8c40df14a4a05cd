-- Days from an asset's latest removal to its return, per contractor.
WITH returned AS (
  SELECT DISTINCT contractor, trim(asset_id) AS a, request_no, received_on
  FROM asset_returns JOIN return_journal USING (request_no)
  JOIN contractors ON contains(upper(storage_code), upper(split_part(storage_pattern, '|', 1)))
    OR contains(upper(storage_code), upper(split_part(storage_pattern, '|', 2)))
  WHERE received_on IS NOT NULL AND regexp_full_match(trim(asset_id), '[0-9]{12}')),
removed AS (SELECT trim(asset_id) AS a, work_date FROM report_removals JOIN report_journal USING (source_file)),
lags AS (
  SELECT contractor, a, request_no, received_on - max(work_date) AS lag
  FROM returned LEFT JOIN removed USING (a) WHERE work_date IS NULL OR work_date <= received_on GROUP BY contractor, a, request_no, received_on
  UNION ALL
  SELECT contractor, a, request_no, NULL FROM returned
  WHERE EXISTS (FROM removed r WHERE r.a = returned.a AND work_date IS NOT NULL)
    AND NOT EXISTS (FROM removed r WHERE r.a = returned.a AND (work_date IS NULL OR work_date <= received_on)))
SELECT contractor, count(a), count(lag), avg(lag), median(lag), max(lag)
FROM contractors LEFT JOIN lags USING (contractor) GROUP BY contractor
