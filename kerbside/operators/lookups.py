"""Route and stop lookups, answered for a whole table of logged requests at once.

A request is either ``explore`` with one service (list its route), ``explore``
with two stop codes (services riding from one to the other), or ``find`` with
search words (stops whose name or road contains them).  Every lookup is a join
of the request table against the staged network tables; nothing is answered
one request at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Search terms shorter than this are looked up by themselves; longer ones by their
# rarest substring of this length.
GRAM = 3


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; the log may hold a request twice."""
    return requests.dropDuplicates(["request_id"])


def explore_service_requests(requests: DataFrame) -> DataFrame:
    """``explore`` requests with one argument, the service upper-cased (not trimmed)."""
    return distinct_requests(requests).where(
        (F.col("command") == F.lit("explore")) & (F.size("args") == 1)
    ).select("request_id", F.upper(F.element_at("args", 1)).alias("service_no"))


def explore_pair_requests(requests: DataFrame) -> DataFrame:
    """``explore`` requests with two stop codes, compared exactly as typed."""
    return distinct_requests(requests).where(
        (F.col("command") == F.lit("explore")) & (F.size("args") == 2)
    ).select(
        "request_id",
        F.element_at("args", 1).alias("from_stop"),
        F.element_at("args", 2).alias("to_stop"),
    )


def lower_letters(text: F.Column) -> F.Column:
    """Lower case letter by letter, so that a letter never depends on where it stands."""
    return F.array_join(F.transform(F.split(text, ""), lambda letter: F.left(F.lower(letter), F.lit(1))), "")


def search_term() -> F.Column:
    """The search words joined by single spaces, lower-cased."""
    return lower_letters(F.array_join(F.col("args"), " "))


def find_requests(requests: DataFrame) -> DataFrame:
    """``find`` requests with a non-empty search term."""
    return distinct_requests(requests).where(F.col("command") == F.lit("find")).select(
        "request_id", search_term().alias("term")
    ).where(F.col("term").isNotNull() & (F.length("term") > 0))


def stop_labels(stops: DataFrame) -> DataFrame:
    """One display label per stop code: 'name (road)'."""
    label = F.concat(F.col("stop_name"), F.lit(" ("), F.col("road_name"), F.lit(")"))
    return stops.where(F.col("bus_stop_code").isNotNull()).groupBy("bus_stop_code").agg(
        F.min(label).alias("label")
    )


def route_listing(requests: DataFrame, routes: DataFrame, stops: DataFrame) -> DataFrame:
    """For each one-service explore request, the ordered, labelled stops in directions 1 and 2."""
    wanted = explore_service_requests(requests)
    r = routes.where(F.col("direction").isin(1, 2)).select(
        "service_no", "direction", "stop_sequence", "bus_stop_code"
    )
    listed = wanted.join(r, "service_no", "inner").join(stop_labels(stops), "bus_stop_code", "left")
    return listed.select(
        "request_id", "service_no", "direction", "stop_sequence", "bus_stop_code",
        F.coalesce("label", F.lit("?")).alias("label"),
    )


def stop_positions(routes: DataFrame) -> DataFrame:
    """Each stop's first (lowest) position on every (service, direction)."""
    return (
        routes.where(F.col("bus_stop_code").isNotNull() & F.col("stop_sequence").isNotNull())
        .groupBy("service_no", "direction", "bus_stop_code")
        .agg(F.min("stop_sequence").alias("position"))
    )


def _rides_from(pairs: DataFrame, positions: DataFrame, end: str, alias: str) -> DataFrame:
    """Positions of one end of each request pair, on every route serving it."""
    p = positions.select(
        "service_no", "direction", F.col("bus_stop_code").alias(end), F.col("position").alias(alias)
    )
    return pairs.join(p, end, "inner")


def asked_once(requests: DataFrame, question: list[str], answer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``answer`` to each distinct question, handed to every request that asks it.

    However often one question is asked, its answer is worked out once.
    """
    first = requests.groupBy(*question).agg(F.min("request_id").alias("request_id"))
    answers = answer(first)
    asked = requests.join(first.withColumnRenamed("request_id", "_first"), question).select("request_id", "_first")
    return asked.join(answers.withColumnRenamed("request_id", "_first"), "_first").select(*answers.columns)


def direct_services(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """For each two-stop explore request, the routes riding from the first stop to the second.

    Joins are anchored on the request's two stops, so the work is the routes through
    those stops, never all pairs of stops on a route.
    """
    return asked_once(explore_pair_requests(requests), ["from_stop", "to_stop"], lambda pairs: _direct(pairs, stop_positions(routes)))


def _direct(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    start = _rides_from(pairs, positions, "from_stop", "from_position")
    finish = _rides_from(pairs.select("request_id", "to_stop"), positions, "to_stop", "to_position")
    rides = start.join(finish, ["request_id", "service_no", "direction"], "inner").where(
        F.col("from_position") < F.col("to_position")
    )
    return rides.select(
        "request_id", "service_no", "direction",
        (F.col("to_position") - F.col("from_position")).cast("int").alias("n_stops"),
    )


def one_transfer_connections(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """For each two-stop explore request, trips with exactly one change of bus.

    The first ride leaves the origin and reaches a transfer stop further along its
    route; the second ride reaches the destination from that stop.  Each side only
    expands the routes through one of the request's stops, then the two meet on
    (request, transfer stop).
    """
    return asked_once(explore_pair_requests(requests), ["from_stop", "to_stop"], lambda pairs: _one_transfer(pairs, stop_positions(routes)))


def _one_transfer(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    out_of = _rides_from(pairs.select("request_id", "from_stop"), positions, "from_stop", "board")
    first = out_of.join(
        positions.select(
            "service_no", "direction", F.col("bus_stop_code").alias("transfer_stop"), F.col("position").alias("drop")
        ),
        ["service_no", "direction"],
        "inner",
    ).where(F.col("drop") > F.col("board")).select(
        "request_id", "from_stop",
        F.col("service_no").alias("first_service"), F.col("direction").alias("first_direction"),
        "transfer_stop", (F.col("drop") - F.col("board")).alias("n1"),
    )
    into = _rides_from(pairs.select("request_id", "to_stop"), positions, "to_stop", "drop2")
    second = into.join(
        positions.select(
            "service_no", "direction", F.col("bus_stop_code").alias("transfer_stop"), F.col("position").alias("board2")
        ),
        ["service_no", "direction"],
        "inner",
    ).where(F.col("board2") < F.col("drop2")).select(
        "request_id", "to_stop",
        F.col("service_no").alias("second_service"), F.col("direction").alias("second_direction"),
        "transfer_stop", (F.col("drop2") - F.col("board2")).alias("n2"),
    )
    joined = first.join(second, ["request_id", "transfer_stop"], "inner").where(
        (F.col("transfer_stop") != F.col("from_stop"))
        & (F.col("transfer_stop") != F.col("to_stop"))
        & ~(
            (F.col("first_service") == F.col("second_service"))
            & (F.col("first_direction") == F.col("second_direction"))
        )
    )
    return joined.select(
        "request_id", "first_service", "first_direction", "transfer_stop", "second_service",
        "second_direction", (F.col("n1") + F.col("n2")).cast("int").alias("n_stops"),
    )


def _grams(text: F.Column, q: int) -> F.Column:
    """All substrings of length q (the whole text when it is shorter than q)."""
    n = F.length(text)
    return F.when(
        n <= F.lit(q), F.array(text)
    ).otherwise(
        F.transform(F.sequence(F.lit(1), n - F.lit(q - 1)), lambda i: F.substring(text, i, q))
    )


def search_stops(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """For each find request, the stops whose lower-cased name or road contains the term.

    A literal substring test (``%`` and ``_`` match only themselves).  Instead of
    testing every request against every stop, stops are indexed by their short
    substrings; each term probes the index with its rarest substring (which every
    match must contain), and only those candidates are tested with ``contains``.
    """
    return asked_once(find_requests(requests), ["term"], lambda terms: _matching_stops(terms, stops))


def _matching_stops(terms: DataFrame, stops: DataFrame) -> DataFrame:
    # identical stop rows collapse to one with a count, and are repeated on output
    distinct_stops = stops.groupBy("bus_stop_code", "stop_name", "road_name").agg(F.count(F.lit(1)).alias("_copies"))
    texts = distinct_stops.select(
        "*",
        lower_letters(F.coalesce("stop_name", F.lit(""))).alias("_name"),
        lower_letters(F.coalesce("road_name", F.lit(""))).alias("_road"),
    )
    index = texts.select(
        "bus_stop_code", "stop_name", "road_name", "_copies", "_name", "_road",
        F.explode(F.array_distinct(F.flatten(F.array(*[
            F.array_union(_grams(F.col("_name"), q), _grams(F.col("_road"), q)) for q in range(1, GRAM + 1)
        ])))).alias("gram"),
    )
    frequency = index.groupBy("gram").agg(F.count(F.lit(1)).alias("_n"))
    probes = terms.select(
        "request_id", "term", F.explode(F.array_distinct(_grams(F.col("term"), GRAM))).alias("gram")
    ).join(frequency, "gram", "inner")
    # a term with a gram that no stop has cannot match; the inner join already drops it
    n_grams = terms.select(
        "request_id", F.size(F.array_distinct(_grams(F.col("term"), GRAM))).alias("_needed")
    )
    best = (
        probes.groupBy("request_id", "term")
        .agg(F.min_by("gram", F.struct("_n", "gram")).alias("gram"), F.count(F.lit(1)).alias("_found"))
        .join(n_grams, "request_id")
        .where(F.col("_found") == F.col("_needed"))
    )
    matched = best.join(index, "gram", "inner").where(
        F.col("_name").contains(F.col("term")) | F.col("_road").contains(F.col("term"))
    )
    return matched.select(
        "request_id", "bus_stop_code", "stop_name", "road_name",
        F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def answer_lookups(
    requests: DataFrame, listing: DataFrame, direct: DataFrame, search: DataFrame
) -> DataFrame:
    """One line per distinct request: its kind and how many result rows it got."""
    kind = (
        F.when((F.col("command") == F.lit("explore")) & (F.size("args") == 1), F.lit("listing"))
        .when((F.col("command") == F.lit("explore")) & (F.size("args") == 2), F.lit("direct"))
        .when((F.col("command") == F.lit("find")) & (F.length(F.array_join("args", " ")) > 0), F.lit("search"))
        .otherwise(F.lit("usage"))
    )
    counts = (
        listing.select("request_id").unionByName(direct.select("request_id")).unionByName(search.select("request_id"))
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        distinct_requests(requests)
        .select("request_id", "command", kind.alias("kind"))
        .join(counts, "request_id", "left")
        .select(
            "request_id", "command", "kind",
            F.when(F.col("kind") == F.lit("usage"), F.lit(0)).otherwise(F.coalesce("_n", F.lit(0))).cast("long").alias(
                "n_results"
            ),
        )
    )
