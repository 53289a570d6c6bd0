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
  SELECT l.*, year(l.begin_ts) - year(d.birth_ts) AS age FROM labels l LEFT JOIN demo d ON d.person_id = l.person_id
), per AS (
  SELECT person_id, count(*) AS visits, count(*) FILTER (WHERE return_in_14) AS returns,
         arg_min_null(age, (begin_ts, encounter_id)) AS age, count(*) >= 5 AS frequent
  FROM lp GROUP BY person_id
), pp AS (
  SELECT per.*, q.bc_ethnicity, q.language, q.race, q.marital_status, q.sex, q.religion
  FROM per LEFT JOIN demo q ON q.person_id = per.person_id
), lg AS (
  SELECT *, CAST(frequent AS VARCHAR) AS g FROM pp UNION ALL SELECT *, 'overall' AS g FROM pp
), cat AS (
  SELECT 'bc_ethnicity' AS variable, CAST(bc_ethnicity AS VARCHAR) AS level, g AS grp FROM lg
  UNION ALL SELECT 'language', CAST(language AS VARCHAR), g FROM lg
  UNION ALL SELECT 'race', CAST(race AS VARCHAR), g FROM lg
  UNION ALL SELECT 'marital_status', CAST(marital_status AS VARCHAR), g FROM lg
  UNION ALL SELECT 'sex', CAST(sex AS VARCHAR), g FROM lg
  UNION ALL SELECT 'religion', CAST(religion AS VARCHAR), g FROM lg
), cc AS (SELECT variable, level, grp, count(*) AS n FROM cat GROUP BY ALL
), nl AS (SELECT variable, count(DISTINCT coalesce(level, chr(0))) AS n_levels FROM cat GROUP BY variable)
SELECT cc.variable, level, grp, n, 100.0 * n / sum(n) OVER (PARTITION BY cc.variable, grp) AS pct,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS sd
FROM cc JOIN nl ON nl.variable = cc.variable WHERE nl.n_levels <= 50
UNION ALL
SELECT 'age', NULL, g, count(age), NULL, avg(age), stddev_samp(age) FROM lg GROUP BY g
UNION ALL
SELECT 'returns', NULL, g, count(returns), NULL, avg(returns), stddev_samp(returns) FROM lg GROUP BY g
