-- Every booked asset with the latest evidence of where it is.
WITH main AS (
  SELECT upper(trim(asset_id)) AS a, upper(trim(site)) AS site, upper(trim(serial_no)) AS serial FROM asset_ledger
  WHERE asset_id IS NOT NULL AND regexp_full_match(trim(sub_number), '0+([.]0*)?') AND source_file = (
    SELECT max_by(source_file, try_strptime(source_file[12:21], '%d.%m.%Y')) FROM asset_ledger
    WHERE regexp_full_match(source_file, 'balance_FA_[0-9]{2}[.][0-9]{2}[.][0-9]{4}[.]xlsx'))),
evidence AS (
  SELECT a, last_seen_at::DATE AS day, 0 AS kind, upper(trim(u.site)) AS place
  FROM radio_units u JOIN main ON upper(trim(serial_no)) = serial AND serial <> ''
  UNION ALL
  SELECT upper(trim(asset_id)), work_date, 1, upper(trim(destination)) FROM report_removals JOIN report_journal USING (source_file)
  UNION ALL
  SELECT upper(trim(asset_id)), received_on, 2, upper(trim(destination)) FROM asset_returns JOIN return_journal USING (request_no)),
latest AS (
  SELECT * FROM evidence WHERE day IS NOT NULL AND place NOT IN ('', 'NULL', 'НЕ ВЫБРАНО')
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY day DESC, kind, place) = 1),
books AS (SELECT a, min(site) AS booked FROM main GROUP BY a)
SELECT a, booked, CASE WHEN day IS NULL THEN 'no_evidence' WHEN place = booked THEN 'confirmed' ELSE 'elsewhere' END,
       ['observed', 'moved', 'returned'][kind + 1], place, day
FROM books LEFT JOIN latest USING (a)
