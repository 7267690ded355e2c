-- Counts, deaths, age at index stay and follow-up per hospital site.
WITH follow_up AS (
    SELECT p.person_id, p.lib_hop, f.t0, f.first_visit_occurrence_id, lv.last_visit_end, ln.last_note_datetime,
           lm.last_measurement_datetime, p.death_datetime,
           greatest(lv.last_visit_end, ln.last_note_datetime, lm.last_measurement_datetime, p.death_datetime) AS latest_news
    FROM person p
    LEFT JOIN (
        SELECT person_id, arg_min(visit_occurrence_id, (visit_start_datetime, visit_occurrence_id)) AS first_visit_occurrence_id,
               min(visit_start_datetime) AS t0
        FROM visit_occurrence WHERE visit_start_datetime <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY person_id
    ) f USING (person_id)
    LEFT JOIN (SELECT person_id, max(visit_end_datetime) AS last_visit_end FROM visit_occurrence
               WHERE visit_end_datetime <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY person_id) lv USING (person_id)
    LEFT JOIN (SELECT person_id, max(note_datetime) AS last_note_datetime FROM note
               WHERE note_datetime <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY person_id) ln USING (person_id)
    LEFT JOIN (SELECT person_id, max(measurement_datetime) AS last_measurement_datetime FROM measurement
               WHERE measurement_datetime <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY person_id) lm USING (person_id)
),
follow AS (
    SELECT *, CAST(date_diff('day', CAST(t0 AS DATE), CAST(latest_news AS DATE)) AS INTEGER) AS followup_time_in_days
    FROM follow_up
)
SELECT f.lib_hop, count(*) AS n_patients, count(f.death_datetime) AS n_deceased, count(f.t0) AS n_with_t0,
    avg(CASE WHEN f.t0 IS NOT NULL THEN year(f.t0) - p.year_of_birth END) AS mean_age_at_t0,
    avg(f.followup_time_in_days) AS mean_followup_days,
    median(f.followup_time_in_days) AS median_followup_days
FROM follow f JOIN person p USING (person_id)
GROUP BY f.lib_hop
