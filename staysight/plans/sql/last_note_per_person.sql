-- Each patient's whole latest note up to the study end.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY note_datetime DESC, note_id ASC) AS rn
    FROM note
    WHERE note_datetime IS NOT NULL AND note_datetime <= TIMESTAMP '2024-12-31 00:00:00'
) WHERE rn = 1
