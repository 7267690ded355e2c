-- Latest lab result time per patient up to the study end, with the smallest id holding it.
SELECT person_id, measurement_datetime AS last_measurement_datetime, measurement_id FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY measurement_datetime DESC, measurement_id ASC) AS rn
    FROM measurement
    WHERE measurement_datetime IS NOT NULL AND measurement_datetime <= TIMESTAMP '2024-12-31 00:00:00'
) WHERE rn = 1
