-- Each patient's index stay: earliest stay start up to the study end.
SELECT person_id, visit_occurrence_id AS first_visit_occurrence_id, visit_start_datetime AS t0 FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY visit_start_datetime ASC, visit_occurrence_id ASC) AS rn
    FROM visit_occurrence
    WHERE visit_start_datetime <= TIMESTAMP '2024-12-31 00:00:00'
) WHERE rn = 1
