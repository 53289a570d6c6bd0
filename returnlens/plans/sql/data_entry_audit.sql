WITH home AS (
  SELECT person_id, address_id, street, city, state, zip_code, country FROM (
    SELECT parent_entity_id AS person_id, address_id,
           coalesce(street_address_1, '') || ' ' || coalesce(street_address_2, '') AS street,
           city, state_cd AS state, zip_cd AS zip_code, country,
           row_number() OVER (PARTITION BY parent_entity_id ORDER BY begin_utc_ts DESC, address_id DESC) AS rn
    FROM street_address WHERE parent_entity_name = 'PERSON' AND address_type = 'home')
  WHERE rn = 1
), ac1 AS (
  SELECT person_id, street, city, state, regexp_replace(zip_code, '(?s)([0-9]{5}).*', '\1') AS zip_code,
         CASE WHEN country IN ('US', 'USA DUP') THEN 'USA' ELSE country END AS country FROM home
), ac2 AS (
  SELECT person_id, CASE WHEN street IS NULL OR street IN (' ', '   ', '00', '000', '00000', '.', 'XX', '9999', '99', 'UNK') THEN 'UNKNOWN' ELSE street END AS street, CASE WHEN city IS NULL OR city IN (' ', '   ', '00', '000', '00000', '.', 'XX', '9999', '99', 'UNK') THEN 'UNKNOWN' ELSE city END AS city, CASE WHEN state IS NULL OR state IN (' ', '   ', '00', '000', '00000', '.', 'XX', '9999', '99', 'UNK') THEN 'UNKNOWN' ELSE state END AS state, CASE WHEN zip_code IS NULL OR zip_code IN (' ', '   ', '00', '000', '00000', '.', 'XX', '9999', '99', 'UNK') THEN 'UNKNOWN' ELSE zip_code END AS zip_code, country FROM ac1
), ac3 AS (
  SELECT person_id, street, city, state, zip_code,
         CASE WHEN city = 'UNKNOWN' AND state = 'UNKNOWN' AND zip_code = 'UNKNOWN' THEN 'UNKNOWN' ELSE country END AS country
  FROM ac2
), ac4 AS (
  SELECT person_id, street, CASE WHEN coalesce((left(street, length(city)) = city AND length(street) > length(city) AND ltrim(substr(street, length(city) + 1), ' ') = ''), false) THEN state ELSE city END AS city, state, zip_code, country FROM ac3
), ac5 AS (
  SELECT person_id, street, city, CASE WHEN coalesce((left(street, length(city)) = city AND length(street) > length(city) AND ltrim(substr(street, length(city) + 1), ' ') = ''), false) THEN zip_code ELSE state END AS state, zip_code, country FROM ac4
), ac6 AS (
  SELECT person_id, regexp_replace(regexp_replace(street, 'C/O[^0-9]*', ' ', 'g'), '^ ([0-9]+)$', 'PO BOX \1') AS street,
         city, state, zip_code, country FROM ac5
), addr AS (
  SELECT *, coalesce(regexp_matches(street, 'P.O. BOX'), false) AS po_box FROM ac6
), e AS (
  SELECT DISTINCT * FROM encounter
), d AS (
  SELECT DISTINCT * FROM diagnosis
), u AS (
  SELECT nurse_unit, count(DISTINCT building) AS buildings FROM encounter WHERE nurse_unit IS NOT NULL GROUP BY nurse_unit
), checks AS (
  SELECT 'zero_encounter_id' AS check_name, count(*) AS n_checked, count(*) FILTER (WHERE encounter_id = 0) AS n_bad FROM e
  UNION ALL SELECT 'unknown_building', count(*), count(*) FILTER (WHERE building IS NULL OR building NOT IN (SELECT building FROM facility_site)) FROM e
  UNION ALL SELECT 'unit_in_many_buildings', count(*), count(*) FILTER (WHERE buildings > 1) FROM u
  UNION ALL SELECT 'po_box_as_home', count(*), count(*) FILTER (WHERE po_box) FROM addr
  UNION ALL SELECT 'care_of_as_street', count(*), count(*) FILTER (WHERE upper(street) LIKE '%C/O%' OR upper(street) LIKE '%ATTN%') FROM home
  UNION ALL SELECT 'other_patient', count(*), count(*) FILTER (WHERE patient_id <> person_id) FROM d
  UNION ALL SELECT 'wrong_person', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM encounter x WHERE x.encounter_id = d.encounter_id AND x.person_id = d.person_id)) FROM d
)
SELECT check_name, n_checked, n_bad, 100.0 * n_bad / nullif(n_checked, 0) AS pct FROM checks
