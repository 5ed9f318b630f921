"""Staging: typed rows out of the stored JSON.

``flatten_arrivals`` unnests each snapshot into one row per predicted bus;
``stage_stops``, ``stage_routes`` and ``stage_services`` type the three
network reference datasets.  All parsing is ``from_json`` with text leaves,
followed by explicit casts, so a quoted and an unquoted number read alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import blank_to_null, freq_bounds, minutes_between
from kerbside.functions.schemas import (
    ARRIVAL_PAYLOAD,
    BUS_ROUTE_RECORD,
    BUS_SERVICE_RECORD,
    BUS_STOP_RECORD,
    SLOT_FIELDS,
    arrival_payload,
)

ARRIVAL_COLUMNS = [
    "polled_at", "bus_stop_code", "service_no", "slot", "operator", "estimated_arrival",
    "minutes_away", "is_monitored", "latitude", "longitude", "crowd_level", "bus_type",
    "is_wheelchair_ok", "origin_code", "destination_code", "visit_number",
]

# The subset of staged columns that bus tracking needs.
TRACKING_COLUMNS = ["polled_at", "bus_stop_code", "service_no", "slot", "estimated_arrival", "is_monitored"]


# Payload fields each staged column reads: (slot fields, service-entry fields).
_NEEDS = {
    "service_no": ([], ["ServiceNo"]),
    "operator": ([], ["Operator"]),
    "estimated_arrival": (["EstimatedArrival"], []),
    "minutes_away": (["EstimatedArrival"], []),
    "is_monitored": (["Monitored"], []),
    "latitude": (["Latitude"], []),
    "longitude": (["Longitude"], []),
    "crowd_level": (["Load"], []),
    "bus_type": (["Type"], []),
    "is_wheelchair_ok": (["Feature"], []),
    "origin_code": (["OriginCode"], []),
    "destination_code": (["DestinationCode"], []),
    "visit_number": (["VisitNumber"], []),
}


def _payload_schema(columns: list[str]):
    if set(columns) >= set(_NEEDS):
        return ARRIVAL_PAYLOAD
    slot_fields, service_fields = {"EstimatedArrival"}, {"ServiceNo", "Operator"}
    for c in columns:
        sf, vf = _NEEDS.get(c, ([], []))
        slot_fields.update(sf)
        service_fields.update(vf)
    return arrival_payload(sorted(slot_fields), sorted(service_fields))


def _slots(snapshots: DataFrame, columns: list[str] = ARRIVAL_COLUMNS) -> DataFrame:
    """One row per (snapshot, service entry, slot) with a non-blank ETA."""
    services = snapshots.select(
        "polled_at",
        "bus_stop_code",
        F.explode(F.from_json("payload", _payload_schema(columns))["Services"]).alias("svc"),
    )
    slots = services.select(
        "polled_at",
        "bus_stop_code",
        F.col("svc.ServiceNo").alias("service_no"),
        F.col("svc.Operator").alias("operator"),
        F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("slot"), F.col(f"svc.{name}").alias("bus"))
            for i, name in enumerate(SLOT_FIELDS)
        ])),
    )
    eta_text = F.col("bus.EstimatedArrival")
    return slots.where(eta_text.isNotNull() & (F.trim(eta_text) != F.lit("")))


def _coordinate(text: str) -> F.Column:
    # '' and '0.0' mean no fix; '0' is kept as zero.
    return F.nullif(F.nullif(F.col(text), F.lit("")), F.lit("0.0")).try_cast("double")


def flatten_arrivals(snapshots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per predicted bus of every stored snapshot.

    ``snapshots`` has ``polled_at``, ``bus_stop_code`` and ``payload``.  A slot is
    dropped when its ETA is blank or missing; the others keep their slot numbers.
    The stop code comes from the row, never from the payload.  ``columns`` limits
    the output to a subset of the staged columns (the tracker needs only six).
    """
    eta = F.col("bus.EstimatedArrival").try_cast("timestamp")
    exprs = {
        "polled_at": F.col("polled_at"),
        "bus_stop_code": F.col("bus_stop_code"),
        "service_no": F.col("service_no"),
        "slot": F.col("slot").cast("int"),
        "operator": F.col("operator"),
        "estimated_arrival": eta,
        "minutes_away": minutes_between(eta, F.col("polled_at")),
        "is_monitored": F.col("bus.Monitored").try_cast("double") == F.lit(1.0),
        "latitude": _coordinate("bus.Latitude"),
        "longitude": _coordinate("bus.Longitude"),
        "crowd_level": blank_to_null("bus.Load"),
        "bus_type": blank_to_null("bus.Type"),
        "is_wheelchair_ok": F.col("bus.Feature") == F.lit("WAB"),
        "origin_code": blank_to_null("bus.OriginCode"),
        "destination_code": blank_to_null("bus.DestinationCode"),
        "visit_number": blank_to_null("bus.VisitNumber").try_cast("smallint"),
    }
    wanted = columns or ARRIVAL_COLUMNS
    return _slots(snapshots, wanted).select(*[exprs[c].alias(c) for c in wanted])


def _records(reference: DataFrame, dataset: str, schema) -> DataFrame:
    return reference.where(F.col("dataset") == F.lit(dataset)).select(
        F.from_json("payload", schema).alias("r"), "loaded_at"
    )


def stage_stops(reference: DataFrame) -> DataFrame:
    """Typed ``BusStops`` records; names are kept exactly as stored."""
    return _records(reference, "BusStops", BUS_STOP_RECORD).select(
        F.col("r.BusStopCode").alias("bus_stop_code"),
        F.col("r.Description").alias("stop_name"),
        F.col("r.RoadName").alias("road_name"),
        F.col("r.Latitude").try_cast("double").alias("latitude"),
        F.col("r.Longitude").try_cast("double").alias("longitude"),
        "loaded_at",
    )


def stage_routes(reference: DataFrame) -> DataFrame:
    """Typed ``BusRoutes`` records; a first or last bus of '-' becomes NULL."""
    return _records(reference, "BusRoutes", BUS_ROUTE_RECORD).select(
        F.col("r.ServiceNo").alias("service_no"),
        F.col("r.Direction").try_cast("int").alias("direction"),
        F.col("r.StopSequence").try_cast("int").alias("stop_sequence"),
        F.col("r.BusStopCode").alias("bus_stop_code"),
        F.col("r.Operator").alias("operator"),
        F.col("r.Distance").try_cast("decimal(10,3)").alias("distance_km"),
        F.nullif(F.col("r.WD_FirstBus"), F.lit("-")).alias("weekday_first_bus"),
        F.nullif(F.col("r.WD_LastBus"), F.lit("-")).alias("weekday_last_bus"),
        "loaded_at",
    )


FREQUENCY_FIELDS = {
    "am_peak": "AM_Peak_Freq",
    "am_offpeak": "AM_Offpeak_Freq",
    "pm_peak": "PM_Peak_Freq",
    "pm_offpeak": "PM_Offpeak_Freq",
}


def stage_services(reference: DataFrame) -> DataFrame:
    """Typed ``BusServices`` records with each frequency text as (min, max) minutes."""
    bounds = []
    for prefix, field in FREQUENCY_FIELDS.items():
        lo, hi = freq_bounds(F.col(f"r.{field}"))
        bounds += [lo.alias(f"{prefix}_freq_min"), hi.alias(f"{prefix}_freq_max")]
    return _records(reference, "BusServices", BUS_SERVICE_RECORD).select(
        F.col("r.ServiceNo").alias("service_no"),
        F.col("r.Direction").try_cast("int").alias("direction"),
        F.col("r.Operator").alias("operator"),
        F.col("r.Category").alias("category"),
        F.col("r.OriginCode").alias("origin_code"),
        F.col("r.DestinationCode").alias("destination_code"),
        *bounds,
        "loaded_at",
    )
