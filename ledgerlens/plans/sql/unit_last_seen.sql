-- Per serial number (trimmed, upper-cased) of the tagged weekly dumps: the dump
-- with the greatest year and week that holds it, the smallest trimmed,
-- upper-cased site in that dump (nulls last) and the latest sighting there.
WITH tagged AS (
  SELECT upper(trim(serial_no)) AS serial_no, dump_file, upper(trim(site)) AS site, last_seen_at,
         CAST(regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 1) AS INT) * 100
           + CAST(regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 2) AS INT) AS week_key
  FROM radio_units
  WHERE serial_no IS NOT NULL
    AND regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 1) <> ''
    AND CAST(regexp_extract(dump_file, '^hwinv_W([0-9]{2})([0-9]{2})[.]zip$', 2) AS INT) BETWEEN 1 AND 53
),
newest AS (SELECT serial_no, max(week_key) AS week_key FROM tagged GROUP BY serial_no)
SELECT t.serial_no, min(t.dump_file) AS dump_file, min(t.site) AS site, max(t.last_seen_at) AS last_seen_at
FROM tagged t JOIN newest n ON t.serial_no = n.serial_no AND t.week_key = n.week_key
GROUP BY t.serial_no
