WITH ns AS (
  SELECT DISTINCT a.begin_ts, month(a.begin_ts) AS admit_month, day(a.begin_ts) AS admit_day, hour(a.begin_ts) AS admit_hour,
         dayname(a.begin_ts) AS admit_day_of_week, year(a.begin_ts) - year(p.birth_ts) AS admit_age,
         a.appointment_state AS appt_status, a.resource_dsc, a.schedule_appointment_id, a.active_indicator,
         r.resource_type_flg, r.dept, s2.appointment_location, s2.person_id, ep.financial_class,
         p.ethnic_group AS ethnicity, p.language, p.marital_status, p.race, p.sex AS gender, p.religion
  FROM appointment a
  LEFT JOIN sched_resource r ON a.resource_cd = r.resource_cd
  LEFT JOIN appointment s2 ON a.schedule_event_id = s2.schedule_id AND s2.role_meaning = 'PATIENT'
  LEFT JOIN person p ON s2.person_id = p.person_id
  LEFT JOIN encounter_plan ep ON s2.encounter_id = ep.encounter_id
  WHERE a.begin_ts BETWEEN TIMESTAMP '2016-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00' AND a.active_indicator = 1
    AND a.appointment_state NOT IN ('PENDING') AND a.end_effective_ts > TIMESTAMP '2020-04-01 00:00:00'
    AND a.role_meaning <> 'PATIENT'
)
SELECT * FROM ns
