"""Small hand-built inputs for unit tests.  All values here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from kerbside.functions.schemas import BUS_SNAPSHOTS, REFERENCE_RECORDS

LOCAL = dt.timezone(dt.timedelta(hours=8))


def local(day: str, hm: str) -> dt.datetime:
    """A local (UTC+8) wall-clock time as a UTC instant."""
    parts = [int(p) for p in hm.split(":")]
    while len(parts) < 3:
        parts.append(0)
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, *parts, tzinfo=LOCAL).astimezone(dt.timezone.utc).replace(tzinfo=None)


def slot(eta: dt.datetime | None, **fields) -> dict:
    if eta is None:
        return {"EstimatedArrival": "", "Monitored": 0, "Latitude": "", "Longitude": "", "Load": "", "Type": "",
                "Feature": "", "OriginCode": "", "DestinationCode": "", "VisitNumber": ""}
    text = eta.replace(tzinfo=dt.timezone.utc).astimezone(LOCAL).isoformat()
    base = {"EstimatedArrival": text, "Monitored": 1, "Latitude": "1.3", "Longitude": "103.8", "Load": "SEA",
            "Type": "DD", "Feature": "WAB", "OriginCode": "00001", "DestinationCode": "00009", "VisitNumber": "1"}
    base.update(fields)
    return base


def payload(stop: str, services: dict[str, list]) -> str:
    entries = []
    for service, etas in services.items():
        entry = {"ServiceNo": service, "Operator": "OP1"}
        for name, eta in zip(["NextBus", "NextBus2", "NextBus3"], list(etas) + [None] * (3 - len(etas))):
            entry[name] = eta if isinstance(eta, dict) else slot(eta)
        entries.append(entry)
    return json.dumps({"BusStopCode": stop, "Services": entries})


def snapshots(spark, rows: list[tuple[dt.datetime, str, str]]):
    return spark.createDataFrame(rows, BUS_SNAPSHOTS)


def reference(spark, records: list[tuple[str, dict]], loaded_at: dt.datetime | None = None):
    at = loaded_at or dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(d, at, json.dumps(r)) for d, r in records], REFERENCE_RECORDS)
