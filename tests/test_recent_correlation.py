"""Correlation of the last values on readings made up for the tests, against pandas."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from linepulse.plans.recent_correlation import recent_value_correlation
from tests.made import write_table

START = datetime(2026, 3, 1)
SIZE = 12


def expected(values: dict[str, list[tuple[int, float]]]) -> dict[tuple, float]:
    """The rule read plainly: windows of every sensor read at a time, filled up, tested and correlated by pandas."""
    found = {}
    for t in range(90):
        windows = {}
        for name, series in values.items():
            past = [v for at, v in series if at <= t][-SIZE:]
            if past and any(at == t for at, _ in series):
                windows[name] = past + [past[-1]] * (SIZE - len(past))
        runs = [next((k for k, v in enumerate(reversed(w)) if v != w[-1]), SIZE) for w in windows.values()]
        if len(windows) < 2 or max(runs) > SIZE // 2 or all(np.std(w) < 0.1 for w in windows.values()):
            continue
        matrix = pd.DataFrame(windows).corr().fillna(0)
        found |= {(t, a, b): matrix.loc[a, b] for a in windows for b in windows}
    return found


def test_matrices_equal_pandas_at_every_time(spark, sf0001, tmp_path):
    rng = np.random.default_rng(5)
    values = {"a": [(t, float(rng.normal())) for t in range(90)], "b": [(t, float(rng.integers(0, 3))) for t in range(0, 90, 2)],
              "c": [(t, 1.0 if 30 < t < 60 else float(rng.normal())) for t in range(0, 90, 3)]}
    readings = [dict(unique_code=f"{name}{t}", work_station_id=3, equipment_type=False, equipment_name=f" {name}", inserted_at=START,
                     measurement_date=START + timedelta(minutes=t), counter_reading=v) for name, series in values.items() for t, v in series]
    readings.append(readings[0] | dict(unique_code="nan", measurement_date=START + timedelta(minutes=1, seconds=1), counter_reading=float("nan")))
    write_table(spark, sf0001, str(tmp_path), "sensor_readings", readings)
    want = expected(values)
    for block_rows in (1_000_000, 20):
        rows = recent_value_correlation(spark, str(tmp_path), size=SIZE, block_rows=block_rows).collect()
        got = {((r.measurement_date - START).total_seconds() // 60, r.sensor_a, r.sensor_b): r.rho for r in rows}
        assert len(rows) == len(got) and got.keys() == want.keys() and len(want) > 100
        assert np.allclose([got[k] for k in want], list(want.values()), atol=1e-9)
