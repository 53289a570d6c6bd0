WITH visits AS (
  SELECT l.person_id, l.begin_ts, l.nurse_unit, l.days_to_return, l.return_nurse_unit, l.return_building, f.dist_sdc, f.dist_return,
         year(l.begin_ts) - year(p.birth_ts) AS admit_age, p.language, d.race, p.marital_status, p.sex, e.admit_type, e.encounter_type,
         d.religion_binary, d.tribal_affil, g.median_income_2018, g.median_home_value_2018, g.rucc_2013, c.chapter_level, l.return_in_14
  FROM {return_label} l JOIN (SELECT DISTINCT encounter_id, admit_type, encounter_type FROM encounter) e ON e.encounter_id = l.encounter_id
  LEFT JOIN person p ON p.person_id = l.person_id LEFT JOIN {demographic_recode} d ON d.person_id = l.person_id
  LEFT JOIN {facility_distance} f ON f.encounter_id = l.encounter_id LEFT JOIN {visit_geo_enrich} g ON g.encounter_id = l.encounter_id
  LEFT JOIN {priority_code} c ON c.encounter_id = l.encounter_id
), texts AS (
  SELECT begin_ts < TIMESTAMP '2019-01-01 00:00:00' AS early, return_in_14, unnest([
    {'column_name': 'person_id', 'grp': CAST(person_id AS VARCHAR)}, {'column_name': 'nurse_unit', 'grp': nurse_unit},
    {'column_name': 'return_nurse_unit', 'grp': return_nurse_unit}, {'column_name': 'return_building', 'grp': return_building},
    {'column_name': 'language', 'grp': language}, {'column_name': 'race', 'grp': race}, {'column_name': 'marital_status', 'grp': marital_status},
    {'column_name': 'sex', 'grp': sex}, {'column_name': 'admit_type', 'grp': admit_type}, {'column_name': 'encounter_type', 'grp': encounter_type},
    {'column_name': 'religion_binary', 'grp': religion_binary}, {'column_name': 'tribal_affil', 'grp': tribal_affil},
    {'column_name': 'chapter_level', 'grp': chapter_level}], recursive := true)
  FROM visits
), numbers AS (
  SELECT begin_ts < TIMESTAMP '2019-01-01 00:00:00' AS early, return_in_14, unnest([
    {'column_name': 'begin_ts', 'x': CAST(epoch_us(begin_ts) AS DOUBLE)}, {'column_name': 'days_to_return', 'x': days_to_return},
    {'column_name': 'dist_sdc', 'x': dist_sdc}, {'column_name': 'dist_return', 'x': dist_return}, {'column_name': 'admit_age', 'x': admit_age},
    {'column_name': 'median_income_2018', 'x': median_income_2018}, {'column_name': 'median_home_value_2018', 'x': median_home_value_2018},
    {'column_name': 'rucc_2013', 'x': rucc_2013}], recursive := true)
  FROM visits
), cells AS (
  SELECT early, return_in_14, column_name, grp FROM texts
  UNION ALL
  SELECT early, return_in_14, column_name, CASE WHEN x IS NOT NULL THEN CAST((100 * count(x) OVER (PARTITION BY column_name ORDER BY x)
         + count(x) OVER (PARTITION BY column_name) - 1) // count(x) OVER (PARTITION BY column_name) AS VARCHAR) END
  FROM numbers
), scored AS (
  SELECT *, coalesce(avg(CAST(return_in_14 AS INTEGER)) FILTER (early) OVER (PARTITION BY column_name, grp),
                     avg(CAST(return_in_14 AS INTEGER)) FILTER (early) OVER (PARTITION BY column_name)) AS score
  FROM cells
), later AS (
  SELECT column_name, return_in_14, rank() OVER w + (count(*) OVER (PARTITION BY column_name, score) - 1) / 2.0 AS place
  FROM scored WHERE NOT early WINDOW w AS (PARTITION BY column_name ORDER BY score)
)
SELECT column_name, column_name NOT IN ('days_to_return', 'return_nurse_unit', 'return_building', 'dist_return') AS known_at_visit, count(*) AS n,
       CASE WHEN count_if(return_in_14) > 0 AND count_if(NOT return_in_14) > 0 AND bool_or((SELECT bool_or(early) FROM cells))
            THEN (sum(place) FILTER (return_in_14) - count_if(return_in_14) * (count_if(return_in_14) + 1) / 2.0)
                 / (count_if(return_in_14) * count_if(NOT return_in_14)) END AS auc
FROM later GROUP BY column_name
