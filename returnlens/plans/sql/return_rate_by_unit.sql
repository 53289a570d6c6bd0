WITH v AS (
  SELECT DISTINCT * FROM encounter
  WHERE begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), n AS (
  SELECT *, lead(begin_ts) OVER (PARTITION BY person_id ORDER BY begin_ts, encounter_id) AS n_ts FROM v
), l AS (
  SELECT nurse_unit, coalesce(epoch_us(n_ts) - epoch_us(begin_ts) <= 1209600000000, false) AS r
  FROM n WHERE nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST')
)
SELECT nurse_unit,
       CAST(count(*) FILTER (WHERE r) AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE NOT r) AS BIGINT) AS non_returns,
       CAST(count(*) FILTER (WHERE r) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT r), 0) AS ratio,
       CAST(count(*) FILTER (WHERE r) AS DOUBLE) / nullif(count(*), 0) AS pct
FROM l GROUP BY nurse_unit
