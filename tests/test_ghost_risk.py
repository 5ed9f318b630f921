"""Fitting the ghost risk.  All sightings are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from kerbside.operators import models


def test_features_are_computed_once(spark, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def seen(minutes):
        computed.add(1)
        return minutes

    start = dt.datetime(2026, 3, 2)
    rows = [(str(i), start + dt.timedelta(minutes=i), "A", "7", 1.0, float(i % 7), 0.0, 1.0, 0.0, str(i % 3), float(i % 2)) for i in range(300)]
    table = spark.createDataFrame(rows, "call_id string, polled_at timestamp, bus_stop_code string, service_no string, slot double, "
                                  "minutes_away double, gps double, n_seen double, drift_minutes double, local_hour string, vanished double")
    features = table.withColumn("minutes_away", F.udf(seen, "double")("minutes_away")).withColumn("last_seen_at", F.col("polled_at"))
    monkeypatch.setattr(models, "ghost_features", lambda *_: features)
    assert models.ghost_risk_model(None, None).scored.count() == 61  # from the 240th on
    assert computed.value == 300
