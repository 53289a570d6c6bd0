WITH dc AS (
  SELECT DISTINCT diagnosis_id, encounter_id, person_id, priority_seq, diagnosis_cd, diagnosis_dsc,
         substr(diagnosis_cd, 1, 3) AS icd_block, replace(diagnosis_cd, '.', '') AS icd_code
  FROM diagnosis WHERE diagnosis_cd IS NOT NULL AND NOT regexp_matches(diagnosis_cd, '^[0-9]')
)
SELECT diagnosis_id, encounter_id, person_id, priority_seq, diagnosis_cd, icd_block, icd_code FROM dc
