"""Fewest bus rides from each origin stop to every stop it can reach.

A ride goes from stop x to stop y when some route (service, direction) visits x
before y (first visits).  The search runs breadth-first, one round per ride,
and works on routes rather than stop pairs: reaching a stop means boarding each
route through it at that stop, and a route boarded earlier along its length
adds only the stops between the new and the old boarding point.  Each round
is checkpointed to the shared folder, so lineage stays one round deep and a
lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.lookups import stop_positions
from kerbside.sources.storage import checkpointed

ROUTE = ["service_no", "direction"]


def stop_reachability_hops(origins: DataFrame, routes: DataFrame) -> DataFrame:
    """``origins`` has ``bus_stop_code``; ``routes`` is staged route stops.

    Returns (origin, bus_stop_code, min_rides) for every reachable stop other than
    the origin.  The number of rounds is the longest shortest chain of rides, which
    the data decides; there is no cap.
    """
    positions = checkpointed(stop_positions(routes))
    start = origins.select(F.col("bus_stop_code").alias("origin")).where(F.col("origin").isNotNull()).distinct()
    frontier = checkpointed(start.select("origin", F.col("origin").alias("bus_stop_code")))
    reached = frontier.select("origin", "bus_stop_code", F.lit(0).alias("min_rides"))
    boarded = None  # (origin, service_no, direction, board): lowest boarding position so far
    rides = 0
    while True:
        rides += 1
        boards = (
            frontier.join(positions, "bus_stop_code", "inner")
            .groupBy("origin", *ROUTE)
            .agg(F.min("position").alias("board"))
        )
        if boarded is not None:
            boards = (
                boards.join(boarded.withColumnRenamed("board", "_old"), ["origin", *ROUTE], "left")
                .where(F.col("_old").isNull() | (F.col("board") < F.col("_old")))
            )
        else:
            boards = boards.withColumn("_old", F.lit(None).cast("int"))
        boards = checkpointed(boards)
        if boards.isEmpty():
            break
        downstream = (
            boards.join(positions, ROUTE, "inner")
            .where(
                (F.col("position") > F.col("board"))
                & (F.col("_old").isNull() | (F.col("position") < F.col("_old")))
            )
            .select("origin", "bus_stop_code")
            .distinct()
        )
        new = checkpointed(downstream.join(reached.select("origin", "bus_stop_code"), ["origin", "bus_stop_code"], "left_anti"))
        boarded_now = boards.select("origin", *ROUTE, "board")
        boarded = boarded_now if boarded is None else checkpointed(
            boarded.join(boarded_now.select("origin", *ROUTE), ["origin", *ROUTE], "left_anti").unionByName(boarded_now)
        )
        if new.isEmpty():
            break
        reached = checkpointed(reached.unionByName(new.withColumn("min_rides", F.lit(rides))))
        frontier = new
    return reached.where(F.col("min_rides") >= 1).select(
        "origin", "bus_stop_code", F.col("min_rides").cast("int").alias("min_rides")
    )
