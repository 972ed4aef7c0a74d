"""Result tables: later writes replace keys, failed ones change nothing, and the jobs fill them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from linepulse.sinks import read_rows, replace_rows


def test_a_later_write_replaces_its_keys_only(spark, tmp_path):
    path, columns = str(tmp_path / "t"), "k string, v int"
    read = lambda: sorted((tuple(r) for r in read_rows(spark, path, ["k"]).select("k", "v").collect()), key=str)
    replace_rows(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], columns), path)
    replace_rows(spark.createDataFrame([("a", 5), (None, 6), ("c", 7)], columns), path)
    expected = [("a", 5), ("b", 3), ("c", 7), (None, 6)]
    assert read() == expected
    broken = spark.createDataFrame([("a", 8), ("b", 9)], columns).withColumn("v", F.when(F.col("v") == 9, F.raise_error(F.lit("made to fail"))).otherwise(F.col("v")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        replace_rows(broken, path)
    assert read() == expected
    replace_rows(spark.createDataFrame([], columns), path)
    assert read() == expected
