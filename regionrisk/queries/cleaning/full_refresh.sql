-- uses: clean_layer, bundle_publish, validation_report, model_input
SELECT * FROM (VALUES
    (1, 'clean_layer', (SELECT sum(row_count)::BIGINT FROM clean_layer), NULL, 1),
    (2, 'feature_panel', (SELECT count(*) FROM feature_panel), NULL, 1),
    (3, 'bundle_publish', (SELECT sum(row_count)::BIGINT FROM bundle_publish), NULL, 2),
    (4, 'validation_report', 10, (SELECT count(*)::INT FROM validation_report WHERE NOT passed), 2),
    (5, 'vulnerability_report', (SELECT count(*) FROM model_input), NULL, 2)
) AS t(stage_no, stage_name, row_count, failed_checks, finished_in_run)
