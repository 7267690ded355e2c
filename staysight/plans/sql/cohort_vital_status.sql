-- Every claim left-joined to the registry rows of its patient.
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
SELECT s.*, r.ben_idt_ano, r.ben_dcd_dte, r.ben_nai_ann, r.ben_sex_cod, r.ben_rng_gem
FROM stacked s LEFT JOIN ir_ben_r r ON s.nir_ano_17 = r.ben_idt_ano
