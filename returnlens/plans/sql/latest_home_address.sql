WITH home AS (
  SELECT person_id, address_id, street, city, state, zip_code, country FROM (
    SELECT parent_entity_id AS person_id, address_id,
           coalesce(street_address_1, '') || ' ' || coalesce(street_address_2, '') AS street,
           city, state_cd AS state, zip_cd AS zip_code, country,
           row_number() OVER (PARTITION BY parent_entity_id ORDER BY begin_utc_ts DESC, address_id DESC) AS rn
    FROM street_address WHERE parent_entity_name = 'PERSON' AND address_type = 'home')
  WHERE rn = 1
)
SELECT * FROM home
