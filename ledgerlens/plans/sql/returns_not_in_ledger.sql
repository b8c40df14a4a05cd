-- Return lines whose 12-digit asset number is not booked in the newest
-- ledger export.
WITH fa_names AS (
  SELECT source_file,
         CAST(try_strptime(regexp_extract(source_file, '^balance_FA_([0-9]{2}[.][0-9]{2}[.][0-9]{4})[.]xlsx$', 1), '%d.%m.%Y') AS DATE) AS d
  FROM (SELECT DISTINCT source_file FROM asset_ledger)
),
fa AS (SELECT source_file FROM fa_names WHERE d IS NOT NULL ORDER BY d DESC, source_file LIMIT 1),
booked AS (SELECT DISTINCT trim(asset_id) AS id FROM asset_ledger
           WHERE source_file = (SELECT source_file FROM fa) AND asset_id IS NOT NULL)
SELECT source_file, asset_id, site, storage_code, request_no
FROM asset_returns
WHERE regexp_matches(trim(asset_id), '^[0-9]{12}$')
  AND trim(asset_id) NOT IN (SELECT id FROM booked)
