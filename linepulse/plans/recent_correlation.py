"""Correlation of the output sensors' last values at each point in time of a workstation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.operators.blocks import BLOCK_ROWS, halo_blocks
from linepulse.operators.readings import latest_cell_value, reading_value, sensor_name
from linepulse.plans.common import current

#: Standard deviation below which a window counts as still.
STILL = 0.1


def recent_matrix(windows: list[np.ndarray], size: int) -> np.ndarray | None:
    """Pearson matrix of the windows (oldest value first), aligned by place.

    A shorter window is filled up with its last value. None if some window ends in a run of one value longer than
    half of `size`, or if all are still. A constant sensor has correlation 0 with all, itself included."""
    filled = np.array([np.pad(w, (0, size - len(w)), mode="edge") for w in windows])
    if (filled[:, -(size // 2) - 1:] == filled[:, -1:]).all(axis=1).any() or (filled.std(axis=1) < STILL).all():
        return None
    centred = filled - filled.mean(axis=1, keepdims=True)
    norm = np.sqrt((centred ** 2).sum(axis=1))
    norm[filled.min(axis=1) == filled.max(axis=1)] = np.inf
    return np.clip(centred @ centred.T / np.outer(norm, norm), -1.0, 1.0)


def recent_value_correlation(spark: SparkSession, base: str, size: int = 50, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per workstation and point in time, the correlation of each pair of output sensors read then, over the last
    `size` values of either.

    Points in time with one sensor only, or whose matrix would say nothing (see `recent_matrix`), have no rows."""
    series = ["work_station_id", "sensor"]
    outputs = current(spark, base).filter(~F.col("equipment_type") & F.col("measurement_date").isNotNull())
    cells = latest_cell_value(
        outputs.select("work_station_id", sensor_name().alias("sensor"), "measurement_date", reading_value().alias("value"), "inserted_at", "unique_code")
        .filter(F.col("value").isNotNull()), [*series, "measurement_date"])
    last = Window.partitionBy(*series, "_block").orderBy("measurement_date").rowsBetween(1 - size, 0)
    at = ["work_station_id", "measurement_date"]
    together = (halo_blocks(cells, series, ["measurement_date"], halo=size - 1, block_rows=block_rows)
                .withColumn("window", F.collect_list("value").over(last)).filter(~F.col("_halo")).groupBy(*at)
                .agg(F.array_sort(F.collect_list(F.struct("sensor", "window"))).alias("sensors")).filter(F.size("sensors") >= 2))

    def correlate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [recent_matrix([s["window"] for s in row], size) for row in batch["sensors"]]
            names = [[s["sensor"] for s in row] for row in batch["sensors"]]
            yield batch[at].assign(names=names, rho=[None if m is None else m.tolist() for m in matrices])

    found = together.mapInPandas(correlate, "work_station_id int, measurement_date timestamp, names array<string>, rho array<array<double>>")
    rows = found.filter(F.col("rho").isNotNull()).select(*at, "names", F.posexplode("rho").alias("_a", "_row"))
    return (rows.select(*at, F.get("names", F.col("_a")).alias("sensor_a"), F.explode(F.arrays_zip(F.col("names").alias("sensor_b"), F.col("_row").alias("rho"))).alias("_b"))
            .select(*at, "sensor_a", "_b.sensor_b", "_b.rho"))
