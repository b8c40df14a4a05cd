-- Main fixed-asset records of every site in the newest ledger export
-- (all sites, empty name pattern: rows with a null name are dropped).
WITH fa_names AS (
  SELECT source_file,
         CAST(try_strptime(regexp_extract(source_file, '^balance_FA_([0-9]{2}[.][0-9]{2}[.][0-9]{4})[.]xlsx$', 1), '%d.%m.%Y') AS DATE) AS d
  FROM (SELECT DISTINCT source_file FROM asset_ledger)
),
fa AS (SELECT source_file FROM fa_names WHERE d IS NOT NULL ORDER BY d DESC, source_file LIMIT 1)
SELECT asset_id, asset_name, batch, site
FROM asset_ledger
WHERE source_file = (SELECT source_file FROM fa)
  AND TRY_CAST(trim(sub_number) AS DOUBLE) = 0
  AND asset_name IS NOT NULL
