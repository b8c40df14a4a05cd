-- Asset records occurring on more than one row within one ledger export.
WITH fa AS (
  SELECT *, CAST(try_strptime(regexp_extract(source_file, '^balance_FA_([0-9]{2}[.][0-9]{2}[.][0-9]{4})[.]xlsx$', 1), '%d.%m.%Y') AS DATE) AS export_date,
         TRY_CAST(trim(sub_number) AS DOUBLE) AS sub_value
  FROM asset_ledger
)
SELECT export_date, asset_id,
       CASE WHEN sub_value IS NULL THEN NULL
            WHEN sub_value = floor(sub_value) THEN CAST(CAST(sub_value AS BIGINT) AS VARCHAR)
            ELSE CAST(sub_value AS VARCHAR) END AS sub_key,
       count(*) AS rows,
       count(DISTINCT (source_file, company_code, asset_id, sub_number, asset_name, inventory_no, serial_no,
                       asset_class, capitalized_on, acquisition_value, book_value, cost_center, batch, site)) AS distinct_rows
FROM fa
WHERE export_date IS NOT NULL AND asset_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
