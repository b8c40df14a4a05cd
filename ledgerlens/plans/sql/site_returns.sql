-- Return lines of every site whose storage code holds either storage code
-- of the default contractor (the first contractors row), ignoring case.
WITH codes AS (
  SELECT lower(trim(unnest(string_split(storage_pattern, '|')))) AS code
  FROM contractors WHERE contractor = 'Сигма'
)
SELECT asset_id, asset_name, site, destination, storage_code, quantity, logistics_comment, request_no
FROM asset_returns r
WHERE storage_code IS NOT NULL
  AND EXISTS (SELECT 1 FROM codes WHERE code <> '' AND contains(lower(r.storage_code), code))
