WITH labels AS (
WITH v AS (
  SELECT DISTINCT * FROM encounter
  WHERE begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), n AS (
  SELECT *, lead(begin_ts) OVER w AS n_ts, lead(nurse_unit) OVER w AS n_unit, lead(building) OVER w AS n_bld
  FROM v WINDOW w AS (PARTITION BY person_id ORDER BY begin_ts, encounter_id)
)
SELECT person_id, encounter_id, begin_ts, nurse_unit,
       coalesce(epoch_us(n_ts) - epoch_us(begin_ts) <= 1209600000000, false) AS return_in_14,
       CASE WHEN n_ts <> begin_ts THEN round((epoch_us(n_ts) - epoch_us(begin_ts)) / 86400000000.0, 1) END AS days_to_return,
       CASE WHEN n_ts <> begin_ts THEN n_unit END AS return_nurse_unit,
       CASE WHEN n_ts <> begin_ts THEN n_bld END AS return_building
FROM n
WHERE nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST')
)
SELECT CAST(year(begin_ts) AS INTEGER) AS year, CAST(month(begin_ts) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE return_in_14) AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE return_in_14) AS DOUBLE) / count(*) AS rate
FROM labels GROUP BY 1, 2
