-- Return lines and quantities per contractor and site; a line counts for
-- every contractor whose storage codes it holds.
WITH codes AS (
  SELECT contractor, lower(trim(unnest(string_split(storage_pattern, '|')))) AS code FROM contractors
),
owned AS (
  SELECT DISTINCT c.contractor, r.rid
  FROM (SELECT *, row_number() OVER () AS rid FROM asset_returns) r
  JOIN codes c ON c.code <> '' AND r.storage_code IS NOT NULL AND contains(lower(r.storage_code), c.code)
),
lines AS (SELECT *, row_number() OVER () AS rid FROM asset_returns)
SELECT o.contractor, l.site, count(*) AS lines, sum(l.quantity) AS quantity
FROM owned o JOIN lines l USING (rid)
GROUP BY o.contractor, l.site
