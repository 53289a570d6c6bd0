WITH home AS (
  SELECT a.person_id, g.fips
  FROM {address_clean} a JOIN {geocode_match} g ON upper(trim(a.street)) IS NOT DISTINCT FROM g.street AND a.city IS NOT DISTINCT FROM g.city
    AND a.state IS NOT DISTINCT FROM g.state AND a.zip_code IS NOT DISTINCT FROM g.zip_code AND a.country IS NOT DISTINCT FROM g.country
  WHERE g.fips IS NOT NULL
), counted AS (
  SELECT h.fips, upper(d.icd_block) AS icd_block, CAST(date_trunc('week', e.begin_ts) AS DATE) AS week, count(DISTINCT e.person_id) AS cases
  FROM encounter e JOIN home h ON h.person_id = e.person_id JOIN {diagnosis_code_clean} d ON d.encounter_id = e.encounter_id
  GROUP BY ALL
), first AS (SELECT CAST(date_trunc('week', min(begin_ts)) AS DATE) AS week FROM encounter
), filled AS (
  SELECT c.fips, c.icd_block, c.week, c.cases, coalesce(p.cases, 0) AS before
  FROM counted c CROSS JOIN range(1, 9) AS r(back)
  LEFT JOIN counted p ON p.fips = c.fips AND p.icd_block = c.icd_block AND p.week = c.week - CAST(7 * r.back AS INTEGER)
  WHERE c.week >= (SELECT week FROM first) + 56
)
SELECT fips, icd_block, week, cases, avg(before) AS expected, stddev_samp(before) AS spread,
       cases >= 3 AND cases > avg(before) + 3 * stddev_samp(before) AS signal
FROM filled GROUP BY fips, icd_block, week, cases
