"""Declared schemas: stored tables and the JSON documents they carry.

Every JSON leaf is read as text and typed afterwards, because a numeric field
declared as a number silently becomes NULL when the feed quotes it.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


# One predicted bus in a service entry.
BUS_SLOT = _struct(
    "EstimatedArrival", "Monitored", "Latitude", "Longitude", "Load", "Type", "Feature",
    "OriginCode", "DestinationCode", "VisitNumber",
)

# Slot field names in queue order: slot 1, 2, 3.
SLOT_FIELDS = ("NextBus", "NextBus2", "NextBus3")

SERVICE_ENTRY = T.StructType(
    [T.StructField("ServiceNo", S), T.StructField("Operator", S)]
    + [T.StructField(f, BUS_SLOT) for f in SLOT_FIELDS]
)

# The arrival answer of one stop.
ARRIVAL_PAYLOAD = T.StructType([T.StructField("Services", T.ArrayType(SERVICE_ENTRY))])


def arrival_payload(slot_fields: list[str], service_fields: list[str]) -> T.StructType:
    """The arrival answer narrowed to the named fields, so the parser builds nothing else."""
    slot = T.StructType([f for f in BUS_SLOT.fields if f.name in slot_fields])
    entry = T.StructType(
        [T.StructField(n, S) for n in service_fields] + [T.StructField(f, slot) for f in SLOT_FIELDS]
    )
    return T.StructType([T.StructField("Services", T.ArrayType(entry))])


# Validation view of a response body: only whether Services is an array.
SERVICES_PROBE = T.StructType([T.StructField("Services", T.ArrayType(S))])

BUS_STOP_RECORD = _struct("BusStopCode", "Description", "RoadName", "Latitude", "Longitude")
BUS_ROUTE_RECORD = _struct(
    "ServiceNo", "Operator", "Direction", "StopSequence", "BusStopCode", "Distance",
    "WD_FirstBus", "WD_LastBus", "SAT_FirstBus", "SAT_LastBus", "SUN_FirstBus", "SUN_LastBus",
)
BUS_SERVICE_RECORD = _struct(
    "ServiceNo", "Direction", "Operator", "Category", "OriginCode", "DestinationCode", "LoopDesc",
    "AM_Peak_Freq", "AM_Offpeak_Freq", "PM_Peak_Freq", "PM_Offpeak_Freq",
)

# A landed page of a paged dataset download: the records kept as JSON text.
DATASET_PAGE = T.StructType([T.StructField("value", T.ArrayType(S))])

# Stored tables.
BUS_SNAPSHOTS = T.StructType([
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("bus_stop_code", S),
    T.StructField("payload", S),
])
POLL_LANDING = T.StructType([
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("bus_stop_code", S),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", S),
    T.StructField("landed_at", T.TimestampType()),
])
REFERENCE_RECORDS = T.StructType([
    T.StructField("dataset", S),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("payload", S),
])
REFERENCE_PAGES = T.StructType([
    T.StructField("dataset", S),
    T.StructField("page_skip", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", S),
])
JOURNEYS = T.StructType([
    T.StructField("trip", S),
    T.StructField("route", S),
    T.StructField("leg", T.IntegerType()),
    T.StructField("service_no", S),
    T.StructField("direction", T.IntegerType()),
    T.StructField("board_stop", S),
    T.StructField("alight_stop", S),
])
LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("command", S),
    T.StructField("args", T.ArrayType(S)),
])

TABLE_SCHEMAS = {
    "bus_snapshots": BUS_SNAPSHOTS,
    "poll_landing": POLL_LANDING,
    "reference_records": REFERENCE_RECORDS,
    "reference_pages": REFERENCE_PAGES,
    "journeys": JOURNEYS,
    "lookup_requests": LOOKUP_REQUESTS,
}
