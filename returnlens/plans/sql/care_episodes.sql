WITH v AS (
  SELECT DISTINCT * FROM encounter
  WHERE begin_ts >= TIMESTAMP '2017-01-01 00:00:00' AND begin_ts <= TIMESTAMP '2019-12-31 00:00:00'
), marked AS (
  SELECT *, coalesce(nurse_unit IN ('QCARE MAIN', 'QCARE HEIGHTS', 'QCARE WEST'), false) AS target,
         CASE WHEN epoch_us(begin_ts) - epoch_us(lag(begin_ts) OVER w) <= 1209600000000 THEN 0 ELSE 1 END AS begins
  FROM v WINDOW w AS (PARTITION BY person_id ORDER BY begin_ts, encounter_id)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY person_id ORDER BY begin_ts, encounter_id ROWS UNBOUNDED PRECEDING) AS episode FROM marked
), bounded AS (
  SELECT *, min(begin_ts) OVER (PARTITION BY person_id, episode) AS start_ts FROM numbered
)
SELECT person_id, start_ts, max(begin_ts) AS end_ts, (epoch_us(max(begin_ts)) - epoch_us(start_ts)) / 86400000000.0 AS days,
       count(*) AS visits, count(*) FILTER (WHERE target) AS target_visits, count(DISTINCT building) AS buildings,
       bool_or(target AND begin_ts = start_ts) AS began_at_target
FROM bounded GROUP BY person_id, episode, start_ts HAVING count(*) FILTER (WHERE target) > 0
