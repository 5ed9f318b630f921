"""Documents that hold passages of a benchmark, by a prefix-filtered set join.

Only DataFrame functions are used.  Each benchmark item gives the word windows that may not
occur in a document.  The words of the windows are ordered by rarity, counted over all
documents.  A document can hold a window only where it holds the window's rarest word, so the
join is on that one word; the word's place then fixes where the window would begin and end,
and the words between are compared exactly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from kerbside.llm.tables import written

# Everything in ASCII but letters and digits parts words; other characters belong to them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows that one broadcast may hold; a larger benchmark is joined part by part.
BROADCAST_WINDOWS = 200_000
# Stands behind the words of every document, so that those without a match are kept.
_END = "\n"


def plain_words(text: str) -> Column:
    """Words with A-Z lower-cased; the first and last may be empty."""
    text = F.coalesce(F.col(text), F.lit(""))
    fold = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(fold), BETWEEN_WORDS)


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """``item``, ``words``: each run of ``window`` words of an item, or all words if it has fewer."""
    words = benchmark.select(F.col(item).alias("item"), F.array_remove(plain_words(text), "").alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return words.select("item", "all", F.explode(starts).alias("at")).select("item", F.slice("all", F.col("at"), window).alias("words")).distinct()


def text_key(text: str) -> Column:
    """Fingerprint of a text."""
    return F.xxhash64(F.col(text))


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    broadcast_windows: int = BROADCAST_WINDOWS,
    keys: bool = False,
) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurrence of a window; ``items`` holds the benchmark
    items with occurring windows, as sorted strings.  A null or empty text has no words.  Items
    without words are ignored; an item with a null id marks words but isn't listed.  Repeated
    rows each come back; null ids stay; other columns are ignored.  With ``keys`` there is also
    ``text_key``, which tells texts under one id apart.
    """
    windows = written(benchmark_windows(benchmark, item, item_text, window).withColumn("number", F.monotonically_increasing_id()), "windows")
    parts = max(1, -(-windows.count() // broadcast_windows))
    held = documents.select(F.col(id).alias("id"), text_key(text).alias("row"), plain_words(text).alias("held"))

    # The rarest word of each window, over all documents, and its place there.
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    if parts == 1:
        vocabulary = F.broadcast(vocabulary)
    counts = held.select(F.explode_outer("held").alias("word")).join(vocabulary, "word", "left_semi").groupBy("word").count()
    placed = windows.select("number", F.posexplode("words").alias("place", "word")).join(counts, "word", "left")
    rarest = placed.groupBy("number").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "place")).alias("rare"))
    needed = written(rarest.where("rare.n > 0").join(windows, "number").select("number", "item", "words", "rare.word", "rare.place"), "prefixes")
    end = needed.sparkSession.range(1).selectExpr("-1L as number", *(
        f"cast(null as {needed.schema[c].dataType.simpleString()}) as {c}" for c in ("item", "words")), f"'{_END}' as word", "0 as place")

    found = None
    marked = held.withColumn("marked", F.concat("held", F.array(F.lit(_END))))
    # (the outer form keeps Spark from splitting each text a second time to test for words)
    places = marked.select("id", "row", "held", F.posexplode_outer("marked").alias("at", "word"))
    for part in range(parts):
        side = needed.where(F.pmod("number", F.lit(parts)) == part)
        side = F.broadcast(side.union(end) if part == 0 else side).withColumnRenamed("word", "rare")
        start = F.col("at") - F.col("place")
        whole = (start >= 0) & (start + F.size("words") <= F.size("held")) & (F.slice("held", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words"))
        hits = places.join(side, (F.col("word") == F.col("rare")) & ((F.col("number") < 0) | whole)).select(
            "id", "row", F.when(F.col("number") >= 0, F.struct(start.alias("start"), (start + F.size("words")).alias("stop"))).alias("span"),
            F.col("item").cast("string").alias("item"),
            F.when(F.col("number") < 0, F.size("held") - (F.col("held")[0] == "").cast("int")
                   - ((F.size("held") > 1) & (F.element_at("held", -1) == "")).cast("int")).alias("n_words"),
        )
        found = hits if found is None else found.union(hits)

    # Overlapping windows count each word once.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, x: F.struct((a["n"] + F.greatest(x["stop"] - F.greatest(x["start"], a["reach"]), F.lit(0))).alias("n"),
                              F.greatest(a["reach"], x["stop"]).alias("reach")),
        lambda a: a["n"].cast("long"),
    )
    by_document = found.groupBy("id", "row").agg(
        F.count("n_words").alias("copies"), F.max("n_words").cast("long").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("item").alias("items"))
    return by_document.select(
        F.col("id").alias(id), "n_words", covered.alias("n_hit"), F.array_sort("items").alias("items"),
        *([F.col("row").alias("text_key")] if keys else []),
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
