-- uses: impact_yearly
SELECT *, avg(luka) OVER recent AS ma_luka, avg(meninggal_hilang) OVER recent AS ma_meninggal_hilang,
    avg(menderita_mengungsi) OVER recent AS ma_menderita_mengungsi
FROM (
    SELECT tahun, sum(luka_sakit)::BIGINT AS luka, sum(meninggal + hilang)::BIGINT AS meninggal_hilang,
        sum(menderita_mengungsi)::BIGINT AS menderita_mengungsi
    FROM impact_yearly GROUP BY tahun
)
WINDOW recent AS (ORDER BY tahun ROWS 4 PRECEDING)
