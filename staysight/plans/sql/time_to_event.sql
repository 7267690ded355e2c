-- Survival time and event per endpoint patient: first endpoint, else censoring at latest news.
WITH first_endpoint AS (
    SELECT person_id, lib_hop,
        CASE WHEN d IS NOT NULL AND (p IS NULL OR d <= p) THEN d WHEN p IS NOT NULL THEN p END AS event_time,
        CASE WHEN d IS NOT NULL AND (p IS NULL OR d <= p) THEN 'fail_death_dtsort'
             WHEN p IS NOT NULL THEN 'fail_soin_palliatif_dtsort' END AS event_name
    FROM (
        SELECT DISTINCT person_id, lib_hop,
            CASE WHEN fail_death_dtsort IS NULL OR isnan(fail_death_dtsort) OR fail_death_dtsort = 0 THEN NULL ELSE fail_death_dtsort END AS d,
            CASE WHEN fail_soin_palliatif_dtsort IS NULL OR isnan(fail_soin_palliatif_dtsort) OR fail_soin_palliatif_dtsort = 0 THEN NULL ELSE fail_soin_palliatif_dtsort END AS p
        FROM endpoints
    )
),
follow_up AS (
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
SELECT e.person_id, e.lib_hop,
    CASE WHEN e.event_time IS NOT NULL THEN e.event_time ELSE CAST(f.followup_time_in_days AS DOUBLE) END AS time,
    CASE WHEN e.event_time IS NOT NULL THEN e.event_time ELSE CAST(f.followup_time_in_days AS DOUBLE) END / 365.25 AS time_years,
    CASE WHEN e.event_time IS NOT NULL THEN 1 ELSE 0 END AS event
FROM first_endpoint e LEFT JOIN follow f USING (person_id)
