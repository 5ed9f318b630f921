"""Readers at the edges: landed response files and the journeys CSV."""

import datetime as dt
import json
import os
import tempfile

from kerbside.sources import landing


def test_landed_files_share_the_run_time_and_take_the_stop_from_the_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up responses of one poll run: two stops answered, one sent text that is not JSON.
    bodies = {
        "00011.json": json.dumps({"BusStopCode": "11", "Services": []}),
        "00012.json": json.dumps({"BusStopCode": "00012", "Services": [{"ServiceNo": "7"}]}),
        "00013.json": "<html>busy</html>",
    }
    for name, text in bodies.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    run = dt.datetime(2026, 10, 8, 0, 0, 0, 123456)
    landed = landing.read_landed_files(spark, folder, run)
    rows = {r.bus_stop_code: r for r in landed.collect()}
    assert set(rows) == {"00011", "00012", "00013"}
    assert {r.polled_at for r in rows.values()} == {run}
    valid = {r.bus_stop_code for r in landing.read_poll_responses(landed).collect()}
    assert valid == {"00011", "00012"}
    assert [r.reason for r in landing.rejected_responses(landed).collect()] == ["not_json"]
