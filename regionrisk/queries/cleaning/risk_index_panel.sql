-- uses: master_panel, yearly_risk_index
SELECT * FROM master_panel LEFT JOIN yearly_risk_index USING (kode_kemendagri, tahun)
UNION ALL BY NAME
SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude)
FROM (SELECT * FROM yearly_risk_index ANTI JOIN master_panel USING (kode_kemendagri, tahun))
LEFT JOIN region_master USING (kode_kemendagri)
