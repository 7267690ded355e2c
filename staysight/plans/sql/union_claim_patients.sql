-- Distinct claim patients with the sources they appear in.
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
)
SELECT nir_ano_17, bool_or(source = 'ccam') AS in_ccam, bool_or(source = 'ucd') AS in_ucd
FROM stacked WHERE nir_ano_17 IS NOT NULL GROUP BY nir_ano_17
