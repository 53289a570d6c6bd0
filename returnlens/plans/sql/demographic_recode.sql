WITH demo AS (
  SELECT person_id, sex, language, marital_status, birth_ts,
         CASE WHEN race0 = 'Native American' THEN 'Native American/Native Alaskan' ELSE race0 END AS race,
         religion_c AS religion,
         CASE WHEN religion_c IN ('Unknown', 'No religious affiliation') THEN 'Undeclared' ELSE 'Declared' END AS religion_binary,
         CASE WHEN eth IN ('Aspen River Nation', 'Stone Creek Band', 'Tallgrass Nation', 'Red Butte Tribe', 'Multiple') THEN eth ELSE 'Not affiliated' END AS tribal_affil,
         CASE WHEN eth = 'Hispanic or Latino' THEN 'Hispanic or Latino' ELSE 'Non-Hispanic or Latino' END AS fed_ethnicity,
         eth AS bc_ethnicity
  FROM (SELECT *, CASE WHEN regexp_matches(ethnic_group, '^\s') THEN 'Not Obtained' ELSE ethnic_group END AS eth,
               CASE WHEN regexp_matches(race, '^\s') THEN 'Not Obtained' ELSE race END AS race0,
               coalesce(religion, 'Unknown') AS religion_c
        FROM person) q
)
SELECT person_id, race, religion, religion_binary, tribal_affil, fed_ethnicity, bc_ethnicity FROM demo
