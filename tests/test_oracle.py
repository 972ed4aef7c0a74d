"""Every query with an SQL statement returns the same rows as DuckDB running that statement."""

from __future__ import annotations

import os

import pytest

from linepulse.oracle import ORACLE_SQL
from linepulse.plans import anomaly, backload, correlation, readings, registry, series
from tests.compare import assert_same, duck

PLANS = {
    "current_readings": readings.current_readings_table,
    "latest_readings_snapshot": readings.latest_readings_snapshot,
    "snapshot_split_io": readings.snapshot_split_io,
    "history_for_pid": readings.history_for_pid,
    "history_for_ws": readings.history_for_ws,
    "scan_by_optc_stock": readings.scan_by_optc_stock,
    "pid_optc_expansion": readings.pid_optc_expansion,
    "prod_order_pids": readings.prod_order_pids,
    "ws_time_range_scan": readings.ws_time_range_scan,
    "table_export_csv": readings.table_export_csv,
    "readings_by_workstation": readings.readings_by_workstation,
    "id_null_tokens": readings.id_null_tokens,
    "calendar_keys": readings.calendar_keys,
    "safe_model_key": readings.safe_model_key,
    "sensor_labels": readings.sensor_labels,
    "io_contamination_check": readings.io_contamination_check,
    "good_label": readings.good_label,
    "label_balance": readings.label_balance,
    "stock_gate": correlation.stock_gate,
    "sparse_sensor_drop": readings.sparse_sensor_drop,
    "scaler_fit": readings.scaler_fit,
    "time_ordered_split": readings.time_ordered_split,
    "model_leaderboard": registry.model_leaderboard,
    "model_registry_index": registry.model_registry_index,
    "best_model_lookup": registry.best_model_lookup,
    "skip_loaded_files": backload.skip_loaded_files,
    "csv_backload": backload.csv_backload,
    "csv_load_stats": backload.csv_load_stats,
    "workstation_profile": series.workstation_profile,
    "spearman_by_ws_stock": correlation.spearman_by_ws_stock,
    "fisher_mean_correlation": correlation.fisher_mean_correlation,
    "grid_resample": series.grid_resample,
    "forward_fill_limit": series.forward_fill_limit,
    "lag_features": series.lag_features,
    "rolling_std": series.rolling_std,
    "sigma_band_anomaly": anomaly.sigma_band_anomaly,
    "baseline_band_anomaly": anomaly.baseline_band_anomaly,
    "trailing_run_length": series.trailing_run_length,
    "auto_fill_limit": series.auto_fill_limit,
}


def test_every_statement_has_a_plan():
    assert set(ORACLE_SQL) <= set(PLANS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_matches_sql(spark, folder, name):
    if name not in ORACLE_SQL:
        pytest.skip("no statement")
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(PLANS[name](spark, base), duck(base), ORACLE_SQL[name])


def test_baseline_band_in_small_blocks_matches_sql(spark, sf001):
    assert_same(anomaly.baseline_band_anomaly(spark, sf001, block_rows=120), duck(sf001),
                ORACLE_SQL["baseline_band_anomaly"])


def test_rolling_windows_in_small_blocks_match_one_block(spark, sf001):
    from tests.compare import rows

    # 30-row windows in 50-row blocks: every series longer than a block runs through the halo copies
    small = series.rolling_std(spark, sf001, size=30, block_rows=50).toPandas()
    whole = series.rolling_std(spark, sf001, size=30).toPandas()
    cols = list(whole.columns)
    assert len(small) == len(whole)
    assert rows(small, cols, 6) == rows(whole, cols, 6)
