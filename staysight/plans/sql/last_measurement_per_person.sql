-- Each patient's whole latest lab result up to the study end.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY measurement_datetime DESC, measurement_id ASC) AS rn
    FROM measurement
    WHERE measurement_datetime IS NOT NULL AND measurement_datetime <= TIMESTAMP '2024-12-31 00:00:00'
) WHERE rn = 1
