-- Units installed and removed per report, site and leftmost catalog entry.
WITH intact AS (
  SELECT source_file FROM report_files WHERE magic = '504b0304' AND list_contains(sheet_names, 'монтаж')
    AND list_contains(sheet_names, 'демонтаж')),
lines AS (
  SELECT source_file, upper(trim(site)) AS site, material_name AS name, TRY_CAST(trim(quantity) AS DECIMAL(18,3)) AS added, 0 AS gone
  FROM report_installs WHERE regexp_full_match(trim(quantity), '-?[0-9]+([.][0-9]{0,3})?')
  UNION ALL
  SELECT source_file, upper(trim(origin)), asset_name, 0, 1 FROM report_removals),
named AS (
  SELECT *, (SELECT arg_min(pattern, (strpos(upper(name), upper(pattern)), entry_no)) FROM hw_catalog
             WHERE trim(pattern) <> '' AND strpos(upper(name), upper(pattern)) > 0) AS equipment
  FROM lines WHERE (added > 0 OR gone > 0) AND site NOT IN ('', 'NULL'))
SELECT source_file, site, equipment, sum(added), sum(gone)::BIGINT, least(sum(added), sum(gone))
FROM named WHERE source_file IN (FROM intact) GROUP BY ALL
