WITH coh AS (SELECT DISTINCT person_id FROM encounter WHERE nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST') AND begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), day AS (
  SELECT DISTINCT begin_ts AS dts, person_id, encounter_id, schedule_appointment_id AS appointment_id, active_indicator
  FROM appointment WHERE begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00' AND role_meaning = 'PATIENT' AND active_indicator = 1 AND person_id IN (SELECT person_id FROM coh)
), zc AS (
  SELECT parent_entity_id AS person_id, coalesce(street_address_1, '') || ' ' || coalesce(street_address_2, '') AS street,
         city, state_cd AS state, zip_cd AS zip_code, country,
         row_number() OVER (PARTITION BY parent_entity_id ORDER BY begin_utc_ts DESC, address_id ASC) AS rn
  FROM street_address WHERE parent_entity_name = 'PERSON' AND address_type = 'home'
), enc AS (
  SELECT DISTINCT encounter_id, building, nurse_unit, admit_type, encounter_type, reason_for_visit FROM encounter WHERE begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), d1 AS (SELECT DISTINCT person_id, encounter_id, diagnosis_id, diagnosis_type, priority_seq FROM diagnosis
), d2 AS (SELECT DISTINCT patient_id, encounter_id, diagnosis_id, diagnosis_cd, diagnosis_dsc FROM diagnosis
), extract AS (
  SELECT DISTINCT day.dts, day.person_id, day.encounter_id, day.appointment_id, day.active_indicator,
         year(day.dts) - year(p.birth_ts) AS admit_age, p.ethnic_group AS ethnicity, p.language, p.race,
         p.marital_status, p.sex, p.religion, zc.street, zc.city, zc.state, zc.zip_code, zc.country,
         enc.building, enc.nurse_unit, enc.admit_type, enc.encounter_type, enc.reason_for_visit,
         d1.priority_seq AS diagnosis_priority_seq, d2.diagnosis_cd AS icd, d1.diagnosis_type, d2.diagnosis_dsc
  FROM day LEFT JOIN person p ON p.person_id = day.person_id
  JOIN zc ON zc.person_id = day.person_id AND zc.rn = 1
  LEFT JOIN enc ON enc.encounter_id = day.encounter_id
  LEFT JOIN d1 ON d1.encounter_id = day.encounter_id AND d1.person_id = day.person_id
  LEFT JOIN d2 ON d2.encounter_id = day.encounter_id AND d2.patient_id = day.person_id AND d2.diagnosis_id = d1.diagnosis_id
)
SELECT * FROM extract
