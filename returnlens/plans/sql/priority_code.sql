WITH dc AS (
  SELECT DISTINCT diagnosis_id, encounter_id, person_id, priority_seq, diagnosis_cd, diagnosis_dsc,
         substr(diagnosis_cd, 1, 3) AS icd_block, replace(diagnosis_cd, '.', '') AS icd_code
  FROM diagnosis WHERE diagnosis_cd IS NOT NULL AND NOT regexp_matches(diagnosis_cd, '^[0-9]')
), pc AS (
  SELECT p.encounter_id, p.icd_code, p.icd_block, i.short_desc, coalesce(i.chapter, 'Missing') AS chapter_level
  FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY priority_seq ASC NULLS LAST, icd_code, diagnosis_id) AS rn FROM dc) p
  LEFT JOIN icd_dictionary i ON i.code = p.icd_code WHERE p.rn = 1
)
SELECT * FROM pc
