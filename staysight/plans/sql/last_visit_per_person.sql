-- Each patient's whole latest stay by stay end, up to the study end.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY visit_end_datetime DESC, visit_occurrence_id ASC) AS rn
    FROM visit_occurrence
    WHERE visit_end_datetime IS NOT NULL AND visit_end_datetime <= TIMESTAMP '2024-12-31 00:00:00'
) WHERE rn = 1
