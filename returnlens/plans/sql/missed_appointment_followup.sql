WITH missed AS (
  SELECT * FROM appointment
  WHERE role_meaning = 'PATIENT' AND active_indicator = 1 AND appointment_state IN ('NO SHOW', 'CANCELED')
    AND end_effective_ts > TIMESTAMP '2020-04-01 00:00:00'
    AND begin_ts BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'
), pairs AS (
  SELECT m.schedule_appointment_id, m.person_id, m.begin_ts, m.appointment_state, m.appointment_location,
         e.encounter_id AS next_encounter_id, e.nurse_unit, (epoch_us(e.begin_ts) - epoch_us(m.begin_ts)) / 86400000000.0 AS days_to_visit,
         row_number() OVER (PARTITION BY m.schedule_appointment_id ORDER BY e.begin_ts, e.encounter_id) AS place
  FROM missed m LEFT JOIN encounter e ON e.person_id = m.person_id AND e.begin_ts >= m.begin_ts
)
SELECT schedule_appointment_id, person_id, begin_ts, appointment_state, next_encounter_id, days_to_visit,
       CASE WHEN days_to_visit IS NULL OR days_to_visit > 14 THEN 'none'
            WHEN nurse_unit = appointment_location THEN 'same place'
            WHEN nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST') THEN 'target unit' ELSE 'other' END AS followup
FROM pairs WHERE place = 1
