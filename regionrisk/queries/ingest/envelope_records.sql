-- uses: answer_lists
SELECT response_id, record_no, list_path,
    try_cast(record ->> 'id' AS BIGINT) AS id,
    try_cast(record ->> 'kode_provinsi' AS BIGINT) AS kode_provinsi,
    record ->> 'nama_provinsi' AS nama_provinsi,
    record ->> 'kode_kabupaten_kota' AS kode_kabupaten_kota,
    record ->> 'nama_kabupaten_kota' AS nama_kabupaten_kota,
    try_cast(record ->> 'jumlah_banjir' AS BIGINT) AS jumlah_banjir,
    record ->> 'satuan' AS satuan,
    try_cast(record ->> 'tahun' AS INT) AS tahun
FROM (
    SELECT response_id, list_path, (generate_subscripts(records, 1) - 1)::INT AS record_no, unnest(records) AS record
    FROM answer_lists
)
