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
), demo AS (
  SELECT person_id, sex, language, marital_status, birth_ts,
         CASE WHEN race0 = 'Native American' THEN 'Native American/Native Alaskan' ELSE race0 END AS race,
         religion_c AS religion,
         CASE WHEN religion_c IN ('Unknown', 'No religious affiliation') THEN 'Undeclared' ELSE 'Declared' END AS religion_binary,
         CASE WHEN eth IN ('Aspen River Nation', 'Stone Creek Band', 'Tallgrass Nation', 'Red Butte Tribe', 'Multiple') THEN eth ELSE 'Not affiliated' END AS tribal_affil,
         CASE WHEN eth = 'Hispanic or Latino' THEN 'Hispanic or Latino' ELSE 'Non-Hispanic or Latino' END AS fed_ethnicity,
         eth AS bc_ethnicity
  FROM (SELECT *, CASE WHEN regexp_matches(ethnic_group, '^\s') THEN 'Not Obtained' ELSE ethnic_group END AS eth,
               CASE WHEN regexp_matches(race, '^\s') THEN 'Not Obtained' ELSE race END AS race0,
               coalesce(religion, 'Unknown') AS religion_c
        FROM person) q
), lp AS (
  SELECT l.*, d.sex, d.language, d.marital_status, d.race, d.religion_binary, d.tribal_affil, d.fed_ethnicity,
         year(l.begin_ts) - year(d.birth_ts) AS age,
         CASE WHEN NOT l.return_in_14 THEN 'no return'
              WHEN l.return_nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST') THEN 'target unit' ELSE 'other' END AS return_class
  FROM labels l LEFT JOIN demo d ON d.person_id = l.person_id
)
SELECT sex, return_class, CAST(age AS INTEGER) AS bin, count(*) AS count, log10(count(*)) AS log10_count
FROM lp WHERE age IS NOT NULL GROUP BY ALL
