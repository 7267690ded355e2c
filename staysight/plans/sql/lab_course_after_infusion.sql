WITH infusions AS (
  SELECT person_id, min(CAST(procedure_datetime AS DATE)) AS infused
  FROM procedure_occurrence WHERE procedure_source_value = 'ZCRT001' GROUP BY person_id
), results AS (
  SELECT DISTINCT measurement_id, person_id, measurement_source_value AS lab, value_as_number AS value,
    CAST(measurement_datetime AS DATE) - infused AS day
  FROM measurement JOIN infusions USING (person_id)
  WHERE infused IS NOT NULL AND measurement_datetime <= TIMESTAMP '2024-12-31 00:00:00' AND isfinite(value_as_number)
), daily AS (
  SELECT person_id, lab, day, avg(value) AS value FROM results GROUP BY ALL
)
SELECT lab, day, count(*) AS n_patients, quantile_cont(value, 0.25), quantile_cont(value, 0.5), quantile_cont(value, 0.75)
FROM daily GROUP BY lab, day
