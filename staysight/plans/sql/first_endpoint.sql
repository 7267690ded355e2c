-- The earlier of death and palliative care per endpoint row; 0, NULL and NaN mean no event.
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
)
SELECT * FROM first_endpoint
