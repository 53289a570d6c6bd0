WITH dc AS (
  SELECT DISTINCT diagnosis_id, encounter_id, person_id, priority_seq, diagnosis_cd, diagnosis_dsc,
         substr(diagnosis_cd, 1, 3) AS icd_block, replace(diagnosis_cd, '.', '') AS icd_code
  FROM diagnosis WHERE diagnosis_cd IS NOT NULL AND NOT regexp_matches(diagnosis_cd, '^[0-9]')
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
)
SELECT * FROM lists
