"""Ride times across stops and the loading of journey files, on hand-worked rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from kerbside.operators import models
from kerbside.settings import DEFAULT_SETTINGS

HEADER = "trip,route,leg,service_no,direction,board_stop,alight_stop"


@pytest.fixture(scope="module")
def routes(spark):
    rows = [("7", 1, 1, "00001", "0.0"), ("7", 1, 2, "00002", "1.5"), ("7", 1, 3, "00003", "4.0"), ("7", 1, 3, "00003", "3.5"),
            ("7", 1, 4, "00001", "5.0"), ("7", 2, 1, "00003", "0.0"), ("7", 2, 2, "00001", "3.0")]
    return spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows],
                                 "service_no string, direction int, stop_sequence int, bus_stop_code string, distance_km decimal(10,3)")


def at(minute):
    return dt.datetime(2026, 3, 2, 8, minute)


def test_models_hold_out_whole_calls(spark):
    # one sighting a minute; each call is seen for ten minutes and ends then
    rows = spark.createDataFrame([(m // 10, at(m), at(m // 10 * 10 + 9)) for m in range(60)], "call long, polled_at timestamp, ended timestamp")
    train, test = models.split_by_call(rows, "ended", DEFAULT_SETTINGS)
    learned, held = ({r.call for r in x.select("call").distinct().collect()} for x in (train, test))
    assert learned and held and not learned & held
    assert train.selectExpr("max(ended)").first()[0] < test.selectExpr("min(polled_at)").first()[0]
