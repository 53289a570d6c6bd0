WITH rc AS (
  SELECT DISTINCT encounter_id, CASE WHEN lower(reason_for_visit) = 'na' THEN NULL ELSE lower(reason_for_visit) END AS reason FROM encounter
)
SELECT encounter_id, reason FROM rc
