WITH v AS (SELECT DISTINCT encounter_id, person_id, begin_ts FROM encounter)
SELECT a.encounter_id, a.person_id,
       (epoch_us(a.begin_ts) - epoch_us(lag(a.begin_ts) OVER (PARTITION BY a.person_id ORDER BY a.begin_ts, a.encounter_id))) / 86400000000.0 AS days_since_last,
       (SELECT count(*) FROM v b
         WHERE b.person_id = a.person_id AND b.encounter_id <> a.encounter_id
           AND b.begin_ts >= a.begin_ts - INTERVAL 365 DAY AND b.begin_ts <= a.begin_ts) AS visits_prior_365
FROM v a
