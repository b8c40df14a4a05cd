-- Main assets of home-region sites in the newest ledger export, labelled by
-- the leftmost catalog entry found in the name (lower entry_no on a tie) and
-- counted per site and label as spelled in the data.
WITH fa_names AS (
  SELECT source_file,
         CAST(try_strptime(regexp_extract(source_file, '^balance_FA_([0-9]{2}[.][0-9]{2}[.][0-9]{4})[.]xlsx$', 1), '%d.%m.%Y') AS DATE) AS d
  FROM (SELECT DISTINCT source_file FROM asset_ledger)
),
fa AS (SELECT source_file FROM fa_names WHERE d IS NOT NULL ORDER BY d DESC, source_file LIMIT 1),
rows AS (
  SELECT row_number() OVER () AS rid, site, asset_name FROM asset_ledger
  WHERE source_file = (SELECT source_file FROM fa)
    AND TRY_CAST(trim(sub_number) AS DOUBLE) = 0
    AND contains(site, 'NS')
),
hits AS (
  SELECT r.rid, r.site, substr(r.asset_name, instr(lower(r.asset_name), lower(c.pattern)), length(c.pattern)) AS equipment,
         instr(lower(r.asset_name), lower(c.pattern)) AS pos, c.entry_no
  FROM rows r JOIN hw_catalog c ON c.pattern <> '' AND instr(lower(r.asset_name), lower(c.pattern)) > 0
),
labelled AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY rid ORDER BY pos, entry_no) = 1)
SELECT site, equipment, count(*) AS ledger_count FROM labelled GROUP BY site, equipment
