"""The stream's micro-batches.  All responses are made up for the test."""

import datetime as dt

from kerbside.functions.schemas import POLL_LANDING
from kerbside.streaming.snapshots import SnapshotStream


def test_small_files_share_a_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")

    def land(minutes):
        for minute in minutes:
            at = dt.datetime(2026, 3, 2, 8, minute)
            row = {"polled_at": at, "bus_stop_code": "A", "http_status": 200, "body": '{"Services":[]}', "landed_at": at}
            spark.createDataFrame([tuple(row[c] for c in POLL_LANDING.names)], POLL_LANDING).coalesce(1).write.mode("append").parquet(landing)

    for minutes, batches in [(range(4), 1), (range(4, 7), 2)]:  # the second run goes on where the first stopped
        land(minutes)
        stream = SnapshotStream(spark, landing, None, str(tmp_path / "stream"))
        stream.run_available()
        assert stream.snapshots().count() == minutes.stop
        assert spark.read.parquet(stream.log.deltas).select("batch").distinct().count() == batches
