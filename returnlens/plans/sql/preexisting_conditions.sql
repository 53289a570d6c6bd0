WITH visits AS (
  SELECT DISTINCT person_id, encounter_id, begin_ts FROM encounter
  WHERE nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST')
    AND begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), blocks(condition, block) AS (
  VALUES ('depression', 'F32'), ('depression', 'F33'), ('diabetes', 'E08'), ('diabetes', 'E09'), ('diabetes', 'E10'),
         ('diabetes', 'E11'), ('diabetes', 'E13'), ('heart disease', 'I20'), ('heart disease', 'I21'), ('heart disease', 'I22'),
         ('heart disease', 'I24'), ('heart disease', 'I25'), ('heart disease', 'I50'), ('hypertension', 'I10'),
         ('hypertension', 'I11'), ('hypertension', 'I12'), ('hypertension', 'I13'), ('hypertension', 'I15'),
         ('hypertension', 'I16'), ('kidney disease', 'N18'), ('lung disease', 'J41'), ('lung disease', 'J42'),
         ('lung disease', 'J43'), ('lung disease', 'J44'), ('lung disease', 'J45'), ('lung disease', 'J47'),
         ('respiratory failure', 'J96')
), recorded AS (
  SELECT DISTINCT d.person_id, d.begin_ts, b.condition
  FROM diagnosis d JOIN blocks b ON upper(left(d.diagnosis_cd, 3)) = b.block
), hits AS (
  SELECT v.encounter_id, r.condition, r.begin_ts
  FROM visits v JOIN recorded r ON r.person_id = v.person_id AND r.begin_ts < v.begin_ts
    AND epoch_us(v.begin_ts) - epoch_us(r.begin_ts) <= 1826 * 86400000000
)
SELECT v.encounter_id, string_agg(DISTINCT h.condition, '; ' ORDER BY h.condition) AS conditions,
       count(DISTINCT h.condition) AS n_conditions, max(h.begin_ts) AS last_recorded
FROM visits v LEFT JOIN hits h ON h.encounter_id = v.encounter_id GROUP BY v.encounter_id
