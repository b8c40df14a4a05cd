-- Book value per asset class from each ledger export to the next.
WITH exports AS (
  SELECT source_file, d, row_number() OVER (ORDER BY d) AS k FROM (
    SELECT DISTINCT source_file, try_strptime(source_file[12:21], '%d.%m.%Y')::DATE AS d FROM asset_ledger
    WHERE regexp_full_match(source_file, 'balance_FA_[0-9]{2}[.][0-9]{2}[.][0-9]{4}[.]xlsx')) WHERE d IS NOT NULL),
v AS (
  SELECT k, asset_class, trim(asset_id) AS a, sum(coalesce(book_value, 0)) AS v
  FROM (SELECT DISTINCT * FROM asset_ledger) JOIN exports USING (source_file) WHERE asset_id IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT coalesce(n.k, p.k + 1) AS k, coalesce(n.asset_class, p.asset_class) AS asset_class, p.v AS before, n.v AS now
  FROM v n FULL JOIN v p ON n.k = p.k + 1 AND n.a = p.a AND n.asset_class IS NOT DISTINCT FROM p.asset_class)
SELECT d, asset_class, round(coalesce(sum(before), 0), 2), round(coalesce(sum(now) FILTER (before IS NULL), 0), 2),
       round(coalesce(sum(before) FILTER (now IS NULL), 0), 2), round(coalesce(sum(now - before), 0), 2),
       round(coalesce(sum(now), 0), 2)
FROM pairs JOIN exports USING (k) WHERE k > 1 GROUP BY d, asset_class
