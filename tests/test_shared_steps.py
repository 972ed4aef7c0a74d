"""Steps that many jobs share move no more than they need, on readings made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from linepulse.plans.common import current
from tests.made import write_table

START = datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def base(spark, sf0001, tmp_path_factory) -> str:
    """Job operation 7 with two sensors at 12 points in time, and three requests for its matrix."""
    folder = str(tmp_path_factory.mktemp("steps"))
    rows = [dict(unique_code=f"{name}{i}", work_station_id=5, job_order_operation_id=7, produced_stock_no="S-1", measurement_date=START + timedelta(minutes=i),
                 inserted_at=START, workstation_state="PRODUCTION", good=i % 3 > 0, equipment_name=name, equipment_type=False, counter_reading=float(i * sign))
            for i in range(12) for name, sign in (("heat", 1), ("speed", -1))]
    write_table(spark, sf0001, folder, "sensor_readings", rows)
    write_table(spark, sf0001, folder, "retrain_requests",
                [dict(request_id=i, received_at=START, job_order_operation_id=7, request_type="correlation") for i in (1, 2, 3)])
    return folder


def test_current_readings_hold_the_named_columns_only(spark, base):
    assert set(current(spark, base, ["good"]).columns) == {"unique_code", "inserted_at", "good"}
