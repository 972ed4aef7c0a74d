"""Rolling moments against direct computation, with a made-up spike in the series."""

from __future__ import annotations

import numpy as np
import pytest

from linepulse.operators.series import rolling_moments


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("block_rows", [60, 1_000_000])
def test_windows_after_a_spike_are_exact(spark, include_current, block_rows):
    size, values = 25, [10.0 + 0.1 * (-1) ** i for i in range(200)]
    values[40] = 1e9
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "k string, i int, v double")
    df = df.withColumn("measurement_date", df.i.cast("timestamp"))
    got = rolling_moments(df, ["k"], ["measurement_date"], "v", size, include_current, block_rows).orderBy("i").collect()
    assert len(got) == len(values)
    for r in got:
        end = r.i + include_current
        window = values[max(0, end - size):end]
        assert r._n == len(window)
        if window:
            assert r._mean == pytest.approx(np.mean(window), rel=1e-9)
            assert r._std == pytest.approx(np.std(window), rel=1e-9)
        else:
            assert r._mean is None and r._std is None
