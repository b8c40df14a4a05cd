-- Per catalog pattern and site: radio units observed versus assets booked,
-- over the newest ledger export and the newest tagged hardware dump.
WITH fa_names AS (
  SELECT source_file,
         CAST(try_strptime(regexp_extract(source_file, '^balance_FA_([0-9]{2}[.][0-9]{2}[.][0-9]{4})[.]xlsx$', 1), '%d.%m.%Y') AS DATE) AS d
  FROM (SELECT DISTINCT source_file FROM asset_ledger)
),
fa AS (SELECT source_file FROM fa_names WHERE d IS NOT NULL ORDER BY d DESC, source_file LIMIT 1),
dumps AS (
  SELECT dump_file,
         regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 1) AS yy,
         regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 2) AS ww
  FROM (SELECT DISTINCT dump_file FROM radio_units)
),
dump AS (SELECT dump_file FROM dumps WHERE yy <> '' AND CAST(ww AS INT) BETWEEN 1 AND 53
         ORDER BY yy DESC, ww DESC LIMIT 1),
ledger AS (
  SELECT site, asset_name AS name, asset_id FROM asset_ledger
  WHERE source_file = (SELECT source_file FROM fa)
    AND TRY_CAST(trim(sub_number) AS DOUBLE) = 0
    AND regexp_matches(site, 'NS', 'i')
),
observed AS (
  SELECT site, unit_type AS name FROM radio_units
  WHERE dump_file = (SELECT dump_file FROM dump) AND upper(trim(region)) = 'NS'
),
rules AS (
  SELECT pattern AS rule_name FROM hw_catalog WHERE trim(pattern) <> ''
  QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY entry_no) = 1
),
lm AS (SELECT r.rule_name, l.* FROM rules r JOIN ledger l ON regexp_matches(l.name, '(?i)' || r.rule_name)),
om AS (SELECT r.rule_name, o.* FROM rules r JOIN observed o ON regexp_matches(o.name, '(?i)' || r.rule_name)),
ok AS (SELECT rule_name FROM lm INTERSECT SELECT rule_name FROM om),
lc AS (SELECT rule_name, site, count(asset_id) AS ledger_count FROM lm WHERE site IS NOT NULL GROUP BY ALL),
oc AS (SELECT rule_name, site, count(*) AS observed_count FROM om WHERE site IS NOT NULL GROUP BY ALL)
SELECT coalesce(oc.rule_name, lc.rule_name) AS rule_name,
       coalesce(oc.site, lc.site) AS site,
       CAST(coalesce(observed_count, 0) AS BIGINT) AS observed_count,
       CAST(coalesce(ledger_count, 0) AS BIGINT) AS ledger_count,
       CAST(coalesce(observed_count, 0) - coalesce(ledger_count, 0) AS BIGINT) AS discrepancy
FROM oc FULL JOIN lc ON oc.rule_name = lc.rule_name AND oc.site = lc.site
WHERE coalesce(oc.rule_name, lc.rule_name) IN (SELECT rule_name FROM ok)
