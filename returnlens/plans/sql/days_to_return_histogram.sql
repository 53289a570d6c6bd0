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
), c AS (
  SELECT days_to_return AS x,
         CASE WHEN NOT return_in_14 THEN 'no return'
              WHEN return_nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST') THEN 'target unit' ELSE 'other' END AS return_class
  FROM labels WHERE days_to_return IS NOT NULL
), r AS (SELECT min(x) AS lo, max(x) AS hi FROM c
), b AS (
  SELECT return_class, CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 36)) AS INTEGER), 35) END AS bin, lo, hi FROM c, r
)
SELECT return_class, bin, lo + bin * CASE WHEN hi = lo THEN 0 ELSE (hi - lo) / 36 END AS bin_start, count(*) AS count
FROM b GROUP BY return_class, bin, lo, hi
