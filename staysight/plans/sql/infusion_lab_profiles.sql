-- Summary of each lab code's results per CAR-T infusion stay.
WITH results AS (
    SELECT DISTINCT measurement_id, visit_occurrence_id, measurement_source_value AS lab, measurement_datetime, value_as_number AS value
    FROM measurement
    WHERE isfinite(value_as_number)
      AND visit_occurrence_id IN (SELECT visit_occurrence_id FROM procedure_occurrence WHERE procedure_source_value = 'ZCRT001')
)
SELECT visit_occurrence_id, lab, count(*) AS n_results, min(value) AS min_value, median(value) AS median_value,
       max(value) AS max_value, min(measurement_datetime) FILTER (value = top) AS peak_datetime
FROM (SELECT *, max(value) OVER (PARTITION BY visit_occurrence_id, lab) AS top FROM results)
GROUP BY visit_occurrence_id, lab
