-- uses: feature_scaling
SELECT v.*, if(std = 0, 0, (coalesce(x, median) - mean) / std) AS z,
    if(feature = 'et0_fao_evapotranspiration_mm_avg', -1, 1) AS direction
FROM feature_values v JOIN feature_scaling USING (feature)
