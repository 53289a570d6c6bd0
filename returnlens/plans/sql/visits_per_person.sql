WITH v AS (
  SELECT DISTINCT * FROM encounter
  WHERE begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), n AS (
  SELECT *, lead(begin_ts) OVER (PARTITION BY person_id ORDER BY begin_ts, encounter_id) AS n_ts FROM v
), l AS (
  SELECT person_id, coalesce(epoch_us(n_ts) - epoch_us(begin_ts) <= 1209600000000, false) AS r
  FROM n WHERE nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST')
)
SELECT person_id, CAST(count(*) AS BIGINT) AS visits, count(*) / 3.0 AS visits_per_year,
       bool_or(r) AS any_return, CAST(count(*) FILTER (WHERE r) AS BIGINT) AS returns
FROM l GROUP BY person_id
