WITH v AS (
  SELECT DISTINCT * FROM encounter
  WHERE begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), n AS (
  SELECT *, lead(begin_ts) OVER (PARTITION BY person_id ORDER BY begin_ts, encounter_id) AS n_ts FROM v
), l AS (
  SELECT epoch_us(n_ts) - epoch_us(begin_ts) AS gap FROM n
  WHERE nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST')
), w AS (SELECT unnest([3, 7, 14, 21, 30, 60, 90]) AS window_days)
SELECT CAST(window_days AS INTEGER) AS window_days,
       CAST((SELECT count(*) FROM l) AS BIGINT) AS n_visits,
       CAST((SELECT count(*) FROM l WHERE gap <= window_days * 86400000000) AS BIGINT) AS n_returns,
       CAST((SELECT count(*) FROM l WHERE gap <= window_days * 86400000000) AS DOUBLE)
         / nullif((SELECT count(*) FROM l), 0) AS rate
FROM w
