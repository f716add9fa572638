-- uses: coded_reports
SELECT * FROM coded_reports
WHERE upper(jenis_bencana) = 'BANJIR' AND kode_kemendagri IS NOT NULL AND tahun IS NOT NULL
