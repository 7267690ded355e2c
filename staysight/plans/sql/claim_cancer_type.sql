-- Cancer type of every claim from its main, else related, diagnosis.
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
SELECT *, CASE
    WHEN dgn_pal IN ('C810','C811','C819','C820','C821','C822','C823','C824','C825','C827','C829','C830','C831','C833','C835','C837','C838','C839','C840','C841','C842','C843','C844','C845','C846','C847','C848','C849','C851','C852','C857','C859','C880','C884') THEN 'lymphome'
    WHEN dgn_pal IN ('C910','C911','C920') THEN 'lal'
    WHEN dgn_pal IN ('C900','C901','C902') THEN 'myelome'
    WHEN dgn_rel IN ('C810','C811','C819','C820','C821','C822','C823','C824','C825','C827','C829','C830','C831','C833','C835','C837','C838','C839','C840','C841','C842','C843','C844','C845','C846','C847','C848','C849','C851','C852','C857','C859','C880','C884') THEN 'lymphome'
    WHEN dgn_rel IN ('C910','C911','C920') THEN 'lal'
    WHEN dgn_rel IN ('C900','C901','C902') THEN 'myelome'
END AS cancer FROM stacked
