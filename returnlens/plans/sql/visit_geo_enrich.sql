WITH lv AS (
  SELECT DISTINCT * FROM encounter WHERE begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), ln AS (
  SELECT *, lead(begin_ts) OVER w AS n_ts, lead(nurse_unit) OVER w AS n_unit, lead(building) OVER w AS n_bld
  FROM lv WINDOW w AS (PARTITION BY person_id ORDER BY begin_ts, encounter_id)
), labels AS (
  SELECT person_id, encounter_id, begin_ts, nurse_unit, building,
         coalesce(epoch_us(n_ts) - epoch_us(begin_ts) <= 1209600000000, false) AS return_in_14,
         CASE WHEN n_ts <> begin_ts THEN round((epoch_us(n_ts) - epoch_us(begin_ts)) / 86400000000.0, 1) END AS days_to_return,
         CASE WHEN n_ts <> begin_ts THEN n_unit END AS return_nurse_unit,
         CASE WHEN n_ts <> begin_ts THEN n_bld END AS return_building
  FROM ln WHERE nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST')
), home AS (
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
), gk AS (
  SELECT DISTINCT upper(trim(street)) AS street, city, state, zip_code, country FROM addr
), gref AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY street, city, state, zip, country ORDER BY geo_id) AS rn FROM geocode_ref) WHERE rn = 1
), geo AS (
  SELECT gk.street, gk.city, gk.state, gk.zip_code, gk.country, g.lat, g.lon,
         CASE WHEN length(g.state_fips) < 2 THEN lpad(g.state_fips, 2, '0') ELSE g.state_fips END || CASE WHEN length(g.county_fips) < 3 THEN lpad(g.county_fips, 3, '0') ELSE g.county_fips END || CASE WHEN length(g.census_tract) < 6 THEN lpad(g.census_tract, 6, '0') ELSE g.census_tract END AS geoid_tract,
         CASE WHEN length(g.state_fips) < 2 THEN lpad(g.state_fips, 2, '0') ELSE g.state_fips END || CASE WHEN length(g.county_fips) < 3 THEN lpad(g.county_fips, 3, '0') ELSE g.county_fips END || CASE WHEN length(g.census_tract) < 6 THEN lpad(g.census_tract, 6, '0') ELSE g.census_tract END || CASE WHEN length(g.census_block) < 4 THEN lpad(g.census_block, 4, '0') ELSE g.census_block END AS geoid_block,
         CASE WHEN length(g.state_fips) < 2 THEN lpad(g.state_fips, 2, '0') ELSE g.state_fips END || CASE WHEN length(g.county_fips) < 3 THEN lpad(g.county_fips, 3, '0') ELSE g.county_fips END AS fips,
         g.lat IS NOT NULL AS matched
  FROM gk LEFT JOIN gref g ON gk.street IS NOT DISTINCT FROM g.street AND gk.city IS NOT DISTINCT FROM g.city
    AND gk.state IS NOT DISTINCT FROM g.state AND gk.zip_code IS NOT DISTINCT FROM g.zip
    AND gk.country IS NOT DISTINCT FROM g.country
), pgeo AS (
  SELECT a.person_id, geo.lat, geo.lon, geo.geoid_tract, geo.geoid_block, geo.fips
  FROM addr a LEFT JOIN geo ON upper(trim(a.street)) IS NOT DISTINCT FROM geo.street AND a.city IS NOT DISTINCT FROM geo.city
    AND a.state IS NOT DISTINCT FROM geo.state AND a.zip_code IS NOT DISTINCT FROM geo.zip_code
    AND a.country IS NOT DISTINCT FROM geo.country
), tm AS (
  SELECT geoid, min(name) AS name,
         max(CASE WHEN variable = 'B06011_001' THEN estimate END) AS median_income_2018,
         max(CASE WHEN variable = 'B25077_001' THEN estimate END) AS median_home_value_2018,
         max(CASE WHEN variable = 'B01003_001' THEN estimate END) AS population
  FROM tract_stats GROUP BY geoid
), ve AS (
  SELECT l.*, pg.lat, pg.lon, pg.geoid_tract, pg.geoid_block, pg.fips, tm.median_income_2018,
         tm.median_home_value_2018, tm.population, ru.rucc_2013
  FROM labels l LEFT JOIN pgeo pg ON pg.person_id = l.person_id
  LEFT JOIN tm ON tm.geoid = pg.geoid_tract
  LEFT JOIN rural_urban ru ON ru.fips = pg.fips
)
SELECT encounter_id, geoid_tract, geoid_block, fips, median_income_2018, median_home_value_2018, rucc_2013 FROM ve
