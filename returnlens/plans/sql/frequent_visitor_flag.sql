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
)
SELECT person_id, count(*) AS n_visits, 5.0 AS threshold, count(*) >= 5 AS frequent FROM labels GROUP BY person_id
