-- Home-region radio units of the newest weekly dump per site and raw unit
-- type, labelled by the leftmost catalog entry found in the type.
WITH dumps AS (
  SELECT dump_file,
         regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 1) AS yy,
         regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 2) AS ww
  FROM (SELECT DISTINCT dump_file FROM radio_units)
),
dump AS (SELECT dump_file FROM dumps WHERE yy <> '' AND CAST(ww AS INT) BETWEEN 1 AND 53
         ORDER BY yy DESC, ww DESC LIMIT 1),
counts AS (
  SELECT site, unit_type, count(*) AS observed_count FROM radio_units
  WHERE dump_file = (SELECT dump_file FROM dump) AND upper(trim(region)) = 'NS' AND unit_type IS NOT NULL
  GROUP BY site, unit_type
),
hits AS (
  SELECT k.site, k.unit_type, substr(k.unit_type, instr(lower(k.unit_type), lower(c.pattern)), length(c.pattern)) AS equipment,
         instr(lower(k.unit_type), lower(c.pattern)) AS pos, c.entry_no
  FROM counts k JOIN hw_catalog c ON c.pattern <> '' AND instr(lower(k.unit_type), lower(c.pattern)) > 0
),
labels AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY site, unit_type ORDER BY pos, entry_no) = 1)
SELECT k.site, k.unit_type, k.observed_count, l.equipment
FROM counts k LEFT JOIN labels l ON k.unit_type = l.unit_type AND k.site IS NOT DISTINCT FROM l.site
