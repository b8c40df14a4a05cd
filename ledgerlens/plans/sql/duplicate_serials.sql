-- Serial numbers seen at two or more sites within one tagged weekly dump.
WITH units AS (
  SELECT dump_file, upper(trim(serial_no)) AS serial_no, upper(trim(site)) AS site
  FROM radio_units
  WHERE regexp_matches(dump_file, '^hwinv_W[0-9]{2}(0[1-9]|[1-4][0-9]|5[0-3])[.]zip$')
    AND serial_no IS NOT NULL AND site IS NOT NULL
)
SELECT dump_file, serial_no, list_sort(list(DISTINCT site)) AS sites, count(DISTINCT site) AS site_count
FROM units
GROUP BY dump_file, serial_no
HAVING count(DISTINCT site) >= 2
