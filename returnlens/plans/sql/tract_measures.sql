SELECT geoid, min(name) AS name,
       max(CASE WHEN variable = 'B06011_001' THEN estimate END) AS median_income_2018,
       max(CASE WHEN variable = 'B25077_001' THEN estimate END) AS median_home_value_2018
FROM tract_stats GROUP BY geoid
