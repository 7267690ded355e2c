-- Notes whose title names a hospitalisation, haematology or a discharge report, in any letter case.
SELECT DISTINCT note_id,
    coalesce(contains(lower(note_title), 'hospit'), false) AS hospit_title,
    coalesce(contains(lower(note_title), 'hemato'), false) AS hemato_title,
    coalesce(contains(lower(note_title), 'crh'), false) AS crh_title
FROM note
