-- One rule per distinct unit type of the newest dump, matched as plain text on both sides.
WITH ledger AS (
  SELECT site, asset_name AS name, asset_id FROM asset_ledger
  WHERE source_file = (SELECT max_by(source_file, try_strptime(regexp_extract(source_file, '^balance_FA_(.*)[.]xlsx$', 1), '%d.%m.%Y'))
                       FROM asset_ledger WHERE regexp_full_match(source_file, 'balance_FA_[0-9]{2}[.][0-9]{2}[.][0-9]{4}[.]xlsx'))
    AND regexp_full_match(trim(sub_number), '0+([.]0*)?') AND upper(site) LIKE '%NS%'),
observed AS (
  SELECT site, unit_type AS name FROM radio_units
  WHERE dump_file = (SELECT max(dump_file) FROM radio_units WHERE regexp_full_match(dump_file, 'hwinv_W[0-9]{4}[.]zip'))
    AND upper(trim(region)) = 'NS'),
rules AS (SELECT DISTINCT upper(trim(name)) AS rule_name FROM observed WHERE name IS NOT NULL),
l AS (SELECT rule_name, site, count(asset_id) AS n FROM ledger JOIN rules ON contains(upper(name), rule_name) GROUP BY ALL),
o AS (SELECT rule_name, site, count(*) AS n FROM observed JOIN rules ON contains(upper(name), rule_name) GROUP BY ALL)
SELECT rule_name, site, coalesce(o.n, 0), coalesce(l.n, 0), coalesce(o.n, 0) - coalesce(l.n, 0)
FROM o FULL JOIN l USING (rule_name, site)
WHERE site IS NOT NULL AND rule_name IN (SELECT rule_name FROM l) AND rule_name IN (SELECT rule_name FROM o)
