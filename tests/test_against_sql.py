"""Each job against an independent DuckDB formulation of its result.

Runs on sf0.01 and on the small table with nulls, NaNs, repeated rows and repeated
keys, so every edge the SQL states is exercised.
"""

from __future__ import annotations

import pytest

from reactorlens.plans import current_readings, file_jobs, model_jobs, profile_reports, readings_jobs
from reactorlens.plans import reference_sql as sql
from tests.conftest import assert_same_rows, data_dir, spark_rows, sql_rows

CASES = [
    ("group_max", profile_reports.group_max, sql.GROUP_MAX_SQL, ["status"]),
    ("group_min", profile_reports.group_min, sql.GROUP_MIN_SQL, ["status"]),
    ("group_mean", profile_reports.group_mean, sql.GROUP_MEAN_SQL, ["status"]),
    ("group_variance", profile_reports.group_variance, sql.GROUP_VARIANCE_SQL, ["status"]),
    ("group_mode", profile_reports.group_mode, sql.GROUP_MODE_SQL, ["status"]),
    ("value_counts", profile_reports.value_counts, sql.VALUE_COUNTS_SQL, ["status", "feature", "value"]),
    ("keyed_sum_mean", profile_reports.keyed_sum_mean, sql.KEYED_SUM_MEAN_SQL, ["status", "feature"]),
    ("class_profile_exact", profile_reports.class_profile_exact, sql.CLASS_PROFILE_EXACT_SQL, ["status", "statistic"]),
    ("group_median_exact", profile_reports.group_median_exact, sql.GROUP_MEDIAN_EXACT_SQL, ["status"]),
    ("group_quartiles_exact", profile_reports.group_quartiles_exact, sql.GROUP_QUARTILES_EXACT_SQL,
     ["status", "quartile"]),
    ("top_values", profile_reports.top_values, sql.TOP_VALUES_SQL, ["status", "feature", "rank"]),
    ("channel_out_of_range_rate", readings_jobs.channel_out_of_range_rate, sql.CHANNEL_OUT_OF_RANGE_RATE_SQL,
     ["unit_id", "day", "feature"]),
    ("channel_class_separation", readings_jobs.channel_class_separation, sql.CHANNEL_CLASS_SEPARATION_SQL, ["feature"]),
    ("unit_sensor_drift", readings_jobs.unit_sensor_drift, sql.UNIT_SENSOR_DRIFT_SQL, ["unit_id", "day", "feature"]),
    ("unit_correlation_matrix", readings_jobs.unit_correlation_matrix, sql.UNIT_CORRELATION_MATRIX_SQL,
     ["unit_id", "feature_a", "feature_b"]),
    ("box_stats", readings_jobs.box_stats, sql.BOX_STATS_SQL, ["status", "feature"]),
    ("box_outliers", readings_jobs.box_outliers, sql.BOX_OUTLIERS_SQL,
     ["reading_id", "ingested_at", "status", "feature", "value"]),
    ("missing_counts", readings_jobs.missing_counts, sql.MISSING_COUNTS_SQL, None),
    ("missing_by_unit_day", readings_jobs.missing_by_unit_day, sql.MISSING_BY_UNIT_DAY_SQL, ["unit_id", "day"]),
    ("late_readings_by_unit", readings_jobs.late_readings_by_unit, sql.LATE_READINGS_BY_UNIT_SQL, ["unit_id"]),
    ("out_of_range_cells", readings_jobs.out_of_range_cells, sql.OUT_OF_RANGE_CELLS_SQL, None),
    ("duplicate_readings", readings_jobs.duplicate_readings, sql.DUPLICATE_READINGS_SQL, ["reading_id"]),
    ("reading_corrections", readings_jobs.reading_corrections, sql.READING_CORRECTIONS_SQL,
     ["reading_id", "corrected_at", "feature"]),
    ("training_data_shift", file_jobs.training_data_shift, sql.TRAINING_DATA_SHIFT_SQL, ["feature"]),
    ("unit_class_summary", readings_jobs.unit_class_summary, sql.UNIT_CLASS_SUMMARY_SQL, ["unit_id", "status", "feature"]),
    ("reactor_type_class_means", readings_jobs.reactor_type_class_means, sql.REACTOR_TYPE_CLASS_MEANS_SQL,
     ["reactor_type", "status"]),
    ("daily_unit_means", readings_jobs.daily_unit_means, sql.DAILY_UNIT_MEANS_SQL, ["unit_id", "day"]),
    ("abnormal_share_by_unit", readings_jobs.abnormal_share_by_unit, sql.ABNORMAL_SHARE_BY_UNIT_SQL, ["unit_id"]),
    ("abnormal_share_by_month", readings_jobs.abnormal_share_by_month, sql.ABNORMAL_SHARE_BY_MONTH_SQL, ["month"]),
    ("unit_kind_means_wide", readings_jobs.unit_kind_means_wide, sql.UNIT_KIND_MEANS_WIDE_SQL, ["unit_id"]),
    ("correlation_matrix", readings_jobs.correlation_matrix, sql.CORRELATION_MATRIX_SQL, ["feature_a", "feature_b"]),
    ("class_correlation_matrix", readings_jobs.class_correlation_matrix, sql.CLASS_CORRELATION_MATRIX_SQL,
     ["status", "feature_a", "feature_b"]),
    ("pair_correlation", readings_jobs.pair_correlation, sql.PAIR_CORRELATION_SQL, ["feature_a", "feature_b"]),
    ("max_row", readings_jobs.max_row, sql.MAX_ROW_SQL, None),
    ("min_row", readings_jobs.min_row, sql.MIN_ROW_SQL, None),
    ("extremes_report", readings_jobs.extremes_report, sql.EXTREMES_REPORT_SQL, ["statistic", "status"]),
    ("prediction_counts", readings_jobs.prediction_counts, sql.PREDICTION_COUNTS_SQL, ["prediction"]),
    ("confusion_matrix", readings_jobs.confusion_matrix, sql.CONFUSION_MATRIX_SQL, None),
    ("error_rate", readings_jobs.error_rate, sql.ERROR_RATE_SQL, None),
    ("accuracy", readings_jobs.accuracy, sql.ACCURACY_SQL, None),
    ("positive_class_rates", readings_jobs.positive_class_rates, sql.POSITIVE_CLASS_RATES_SQL, None),
    ("negative_class_rates", readings_jobs.negative_class_rates, sql.NEGATIVE_CLASS_RATES_SQL, None),
    ("rule_metrics_by_unit", readings_jobs.rule_metrics_by_unit, sql.RULE_METRICS_BY_UNIT_SQL, ["unit_id"]),
    ("select_features", readings_jobs.select_features, sql.SELECT_FEATURES_SQL, None),
    ("readings_of_class", readings_jobs.readings_of_class, sql.READINGS_OF_CLASS_SQL, ["reading_id", "ingested_at"]),
    ("to_long", readings_jobs.to_long, sql.TO_LONG_SQL, ["reading_id", "ingested_at", "feature"]),
    ("encode_label", model_jobs.encode_label, sql.ENCODE_LABEL_SQL, ["status"]),
    ("split_train_test", model_jobs.split_train_test, sql.SPLIT_TRAIN_TEST_SQL, ["reading_id"]),
    ("split_sizes", model_jobs.split_sizes, sql.SPLIT_SIZES_SQL, ["split"]),
    ("feature_stddevs", model_jobs.feature_stddevs, sql.FEATURE_STDDEVS_SQL, ["feature"]),
    ("latest_readings", current_readings.latest_readings, sql.LATEST_READINGS_SQL, ["reading_id"]),
    ("quarantine_reading_lines", file_jobs.quarantine_reading_lines, sql.QUARANTINE_READING_LINES_SQL,
     ["file_name", "line_no"]),
    ("ingest_reading_files", file_jobs.ingest_reading_files, sql.INGEST_READING_FILES_SQL, ["file_name", "line_no"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, query, keys):
    root = data_dir(folder)
    actual = spark_rows(job(spark, root))
    expected = sql_rows(root, query)
    assert_same_rows(actual, expected, keys, rel=1e-7, abs_tol=1e-9)
