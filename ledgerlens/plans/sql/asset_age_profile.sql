-- Main assets of the newest ledger export per asset class and capitalization
-- year: count, book value and acquisition value.
WITH fa_names AS (
  SELECT source_file,
         CAST(try_strptime(regexp_extract(source_file, '^balance_FA_([0-9]{2}[.][0-9]{2}[.][0-9]{4})[.]xlsx$', 1), '%d.%m.%Y') AS DATE) AS d
  FROM (SELECT DISTINCT source_file FROM asset_ledger)
),
fa AS (SELECT source_file FROM fa_names WHERE d IS NOT NULL ORDER BY d DESC, source_file LIMIT 1)
SELECT asset_class, CAST(year(capitalized_on) AS INTEGER) AS capitalized_year, count(*) AS assets,
       sum(book_value) AS book_value_total, sum(acquisition_value) AS acquisition_total
FROM asset_ledger
WHERE source_file = (SELECT source_file FROM fa) AND TRY_CAST(trim(sub_number) AS DOUBLE) = 0
GROUP BY ALL
