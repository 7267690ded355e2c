-- Notes whose document class is exactly one of the discharge report classes.
SELECT DISTINCT note_id,
    coalesce(note_class_source_value IN ('CRH-HOSPI', 'CRH-HEMATO', 'CRH-S', 'CRH-J'), false) AS crh_class
FROM note
