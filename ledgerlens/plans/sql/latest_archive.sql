-- The newest tagged weekly hardware dump, by year and week in its name.
SELECT dump_file, 2000 + CAST(yy AS INT) AS year, CAST(ww AS INT) AS week
FROM (
  SELECT dump_file,
         regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 1) AS yy,
         regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 2) AS ww
  FROM (SELECT DISTINCT dump_file FROM radio_units)
)
WHERE yy <> '' AND CAST(ww AS INT) BETWEEN 1 AND 53
ORDER BY year DESC, week DESC
LIMIT 1
