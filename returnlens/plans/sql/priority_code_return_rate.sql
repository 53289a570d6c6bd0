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
), dc AS (
  SELECT DISTINCT diagnosis_id, encounter_id, person_id, priority_seq, diagnosis_cd, diagnosis_dsc,
         substr(diagnosis_cd, 1, 3) AS icd_block, replace(diagnosis_cd, '.', '') AS icd_code
  FROM diagnosis WHERE diagnosis_cd IS NOT NULL AND NOT regexp_matches(diagnosis_cd, '^[0-9]')
), pc AS (
  SELECT p.encounter_id, p.icd_code, p.icd_block, i.short_desc, coalesce(i.chapter, 'Missing') AS chapter_level
  FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY priority_seq ASC NULLS LAST, icd_code, diagnosis_id) AS rn FROM dc) p
  LEFT JOIN icd_dictionary i ON i.code = p.icd_code WHERE p.rn = 1
), rc AS (
  SELECT DISTINCT encounter_id, CASE WHEN lower(reason_for_visit) = 'na' THEN NULL ELSE lower(reason_for_visit) END AS reason FROM encounter
), cl AS (
  SELECT encounter_id,
         string_agg(icd_code, '; ' ORDER BY priority_seq DESC NULLS LAST, icd_code, icd_block, diagnosis_id) AS icd_all,
         string_agg(icd_block, '; ' ORDER BY priority_seq DESC NULLS LAST, icd_code, icd_block, diagnosis_id) AS icd_block_all,
         string_agg(DISTINCT diagnosis_dsc, '; ' ORDER BY diagnosis_dsc) AS dsc_all
  FROM dc GROUP BY encounter_id
), rl AS (
  SELECT encounter_id, string_agg(DISTINCT reason, '; ' ORDER BY reason) AS reason_all FROM rc WHERE reason IS NOT NULL GROUP BY encounter_id
), lists AS (
  SELECT coalesce(cl.encounter_id, rl.encounter_id) AS encounter_id, icd_all, icd_block_all, dsc_all, reason_all
  FROM cl FULL JOIN rl ON cl.encounter_id = rl.encounter_id
), nx AS (
  SELECT encounter_id, lead(encounter_id) OVER (PARTITION BY person_id ORDER BY begin_ts, encounter_id) AS next_id,
         lead(begin_ts) OVER (PARTITION BY person_id ORDER BY begin_ts, encounter_id) AS next_ts, begin_ts FROM lv
), r AS (
  SELECT l.encounter_id, pc.icd_code, lists.icd_all
  FROM labels l JOIN nx ON nx.encounter_id = l.encounter_id
  LEFT JOIN pc ON pc.encounter_id = l.encounter_id
  LEFT JOIN lists ON lists.encounter_id = nx.next_id
  WHERE l.return_in_14 AND nx.next_ts <> nx.begin_ts
)
SELECT count(*) AS n,
       count(*) FILTER (WHERE icd_code IS NOT NULL AND list_contains(string_split(icd_all, '; '), icd_code)) AS n_repeat,
       count(*) FILTER (WHERE icd_code IS NOT NULL AND list_contains(string_split(icd_all, '; '), icd_code)) / nullif(count(*), 0) AS pct
FROM r
