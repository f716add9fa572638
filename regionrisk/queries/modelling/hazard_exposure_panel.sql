-- uses: vulnerability_score, hazard_name_match
SELECT *
FROM vulnerability_score
LEFT JOIN (
    SELECT kode_kemendagri, avg(luas_bahaya_ha) AS luas_bahaya_ha, avg(jiwa_terpapar) AS jiwa_terpapar,
        avg(fisik_rp_miliar) FILTER (isfinite(fisik_rp_miliar)) AS fisik_rp_miliar,
        avg(ekonomi_rp_miliar) FILTER (isfinite(ekonomi_rp_miliar)) AS ekonomi_rp_miliar,
        avg(lingkungan_ha) AS lingkungan_ha
    FROM hazard_exposure JOIN hazard_name_match USING (category)
    GROUP BY kode_kemendagri
) USING (kode_kemendagri)
