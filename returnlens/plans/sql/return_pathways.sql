WITH v AS (
  SELECT DISTINCT encounter_id, person_id, begin_ts, nurse_unit FROM encounter
  WHERE begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), n AS (
  SELECT encounter_id, lead(encounter_id) OVER (PARTITION BY person_id ORDER BY begin_ts, encounter_id) AS next_id,
         lead(begin_ts) OVER (PARTITION BY person_id ORDER BY begin_ts, encounter_id) AS next_ts
  FROM v
), pc AS (SELECT encounter_id, chapter_level FROM {priority_code}
), l AS (
  SELECT r.*, coalesce(here.chapter_level, 'Missing') AS chapter,
         CASE WHEN n.next_ts <> r.begin_ts THEN coalesce(back.chapter_level, 'Missing') END AS return_chapter
  FROM {return_label} r JOIN n ON n.encounter_id = r.encounter_id
  LEFT JOIN pc here ON here.encounter_id = r.encounter_id LEFT JOIN pc back ON back.encounter_id = n.next_id
), routes AS (
  SELECT 'place' AS "view", nurse_unit AS origin, return_nurse_unit AS destination, person_id, return_in_14, days_to_return FROM l
  UNION ALL SELECT 'reason', chapter, return_chapter, person_id, return_in_14, days_to_return FROM l
), g AS (
  SELECT "view", origin, destination, count(*) AS returns, count(DISTINCT person_id) AS persons, median(days_to_return) AS median_days
  FROM routes WHERE return_in_14 GROUP BY ALL
), rated AS (
  SELECT *, returns / (SELECT count(*) FROM routes r WHERE r."view" = g."view" AND r.origin IS NOT DISTINCT FROM g.origin) AS share,
         (SELECT sum(returns) FROM g h WHERE h."view" = g."view" AND h.destination IS NOT DISTINCT FROM g.destination)
         / (SELECT count(*) FROM l) AS usual
  FROM g
)
SELECT * EXCLUDE (usual), share / usual AS lift FROM rated
