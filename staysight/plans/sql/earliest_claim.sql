-- Each patient's first claim across both sources.
WITH stacked AS (
    SELECT 'ccam' AS source, ben_nir_psa AS nir_ano_17, exe_soi_dtd,
           CAST(try_strptime(regexp_extract(exe_soi_dtd, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) AS care_date,
           dgn_pal, dgn_rel, cam_prs_ide, CAST(NULL AS VARCHAR) AS ucd_ucd_cod, eta_num, rsa_num
    FROM ccam
    UNION ALL
    SELECT 'ucd', nir_ano_17, exe_soi_dtd,
           CAST(try_strptime(regexp_extract(exe_soi_dtd, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE),
           dgn_pal, dgn_rel, CAST(NULL AS VARCHAR), ucd_ucd_cod, eta_num, rsa_num
    FROM ucd
),
earliest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY nir_ano_17
            ORDER BY care_date ASC NULLS LAST, source ASC, rsa_num ASC NULLS LAST, eta_num ASC NULLS LAST,
                     cam_prs_ide ASC NULLS LAST, ucd_ucd_cod ASC NULLS LAST, dgn_pal ASC NULLS LAST,
                     dgn_rel ASC NULLS LAST, exe_soi_dtd ASC NULLS LAST) AS rn
        FROM stacked WHERE nir_ano_17 IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM earliest
