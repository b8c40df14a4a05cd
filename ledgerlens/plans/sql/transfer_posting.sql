-- The first ledger export that shows a reported transfer.
WITH exports AS (
  SELECT DISTINCT source_file AS f, try_strptime(source_file[12:21], '%d.%m.%Y')::DATE AS d FROM asset_ledger
  WHERE regexp_full_match(source_file, 'balance_FA_[0-9]{2}[.][0-9]{2}[.][0-9]{4}[.]xlsx')),
booked AS (
  SELECT d, trim(asset_id) AS a, min(upper(trim(site, E'  \t\n'))) AS site FROM asset_ledger JOIN exports ON f = source_file
  WHERE d IS NOT NULL AND asset_id IS NOT NULL AND regexp_full_match(trim(sub_number), '0+([.]0*)?') GROUP BY ALL),
lines AS (
  SELECT source_file, source_row, trim(asset_id) AS a, upper(trim(destination)) AS destination, work_date
  FROM report_removals JOIN report_files USING (source_file) LEFT JOIN report_journal USING (source_file)
  WHERE magic = '504b0304' AND list_contains(sheet_names, 'монтаж') AND list_contains(sheet_names, 'демонтаж')
    AND regexp_full_match(trim(asset_id), '[0-9]{12}') AND upper(trim(destination)) NOT IN ('', 'NULL', 'НЕ ВЫБРАНО')),
found AS (
  SELECT *, (SELECT min(d) FROM booked b WHERE b.a = l.a AND d >= work_date AND b.site = l.destination) AS posted_on,
         (SELECT count(*) FROM booked b WHERE b.a = l.a AND d >= work_date) AS n FROM lines l)
SELECT source_file, source_row, a, destination, work_date, posted_on,
       CASE WHEN work_date IS NULL THEN 'undated' WHEN posted_on IS NOT NULL THEN 'posted'
            WHEN work_date > (SELECT max(d) FROM exports) THEN 'no_export' WHEN n = 0 THEN 'not_on_books' ELSE 'open' END
FROM found
