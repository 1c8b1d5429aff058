-- One row per distinct vehicle id with attributes from its trailing number n.
SELECT vehicle_id,
       CASE n % 4 WHEN 0 THEN 'Model A' WHEN 1 THEN 'Model B' WHEN 2 THEN 'Model C' WHEN 3 THEN 'Model D' END AS model,
       CAST(2019 + n % 6 AS BIGINT) AS manufacture_year,
       CAST(CASE n % 4 WHEN 0 THEN 40.0 WHEN 1 THEN 60.0 WHEN 2 THEN 75.0 WHEN 3 THEN 90.0 END AS DOUBLE) AS battery_capacity_kwh,
       CASE n % 4 WHEN 0 THEN 'north' WHEN 1 THEN 'south' WHEN 2 THEN 'east' WHEN 3 THEN 'west' END AS fleet,
       CASE n % 4 WHEN 0 THEN 'Maharashtra' WHEN 1 THEN 'Karnataka' WHEN 2 THEN 'Tamil Nadu' WHEN 3 THEN 'Gujarat' END AS region
FROM (SELECT vehicle_id, TRY_CAST(nullif(regexp_extract(vehicle_id, '([0-9]+)$', 1), '') AS HUGEINT) AS n
      FROM (SELECT DISTINCT vehicle_id FROM telemetry_raw))
ORDER BY vehicle_id NULLS LAST
