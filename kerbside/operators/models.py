"""Learned models over the reliability facts, trained and applied with Spark ML.

Both models split the scored history by time: they learn from calls whose outcome
was known by the cutoff and are applied to sightings of other calls after it, so what
they report is held-out accuracy, the way they would be used on new predictions.

* ``eta_bias_model`` learns how late the bus tends to be relative to the
  predicted arrival, from horizon, live-GPS flag, stop, service and local hour
  (shrunken group medians), and corrects new predictions by it.
* ``ghost_risk_model`` learns, from a bus's sightings so far, the chance that it
  will vanish from the predictions instead of arriving.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import local_hour, micros_between
from kerbside.settings import DEFAULT_SETTINGS, Settings
from kerbside.sources.storage import checkpointed

CALL_KEY = ["bus_stop_code", "service_no", "session_no", "bus_index"]
# Share of the history, by poll time, that the models learn from.
TRAIN_SHARE = 0.8


def time_cutoff(df: DataFrame, share: float = TRAIN_SHARE):
    """The poll time below which ``share`` of the rows lie (a scalar subquery)."""
    micros = df.select(F.percentile_approx(F.unix_micros("polled_at"), share, 10_000).alias("c")).scalar()
    return F.timestamp_micros(micros)


def split_by_call(rows: DataFrame, ended: str, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows that share no call.

    ``ended`` is the instant a call's outcome hangs on; a session gap later, no further poll
    can change it.  Later sightings of calls already settled by the cutoff are in neither part.
    """
    cutoff = time_cutoff(rows)
    settled = F.timestamp_micros(F.unix_micros(ended) + F.lit(settings.max_poll_gap_us)) < cutoff
    late = F.col("polled_at") >= cutoff
    return rows.where(settled & ~late), rows.where(~settled & late)


def _categorical(cols: list[str]) -> tuple[list, list[str]]:
    stages, outputs = [], []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_vec", handleInvalid="keep"))
        outputs.append(f"{c}_vec")
    return stages, outputs


@dataclass
class FittedModel:
    model: object
    scored: DataFrame


def eta_bias_features(predictions: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Scored predictions with the model's inputs: horizon, GPS flag, stop, service, local hour."""
    return predictions.where(F.col("error_minutes").isNotNull()).select(
        "call_id", "polled_at", "bus_stop_code", "service_no", "horizon", "is_monitored",
        "predicted_arrival", "arrived_at",
        local_hour("polled_at", settings).cast("string").alias("local_hour"),
        F.coalesce(F.col("is_monitored").cast("double"), F.lit(0.0)).alias("gps"),
        F.col("error_minutes").cast("double").alias("error_minutes"),
    )


# Levels of the ETA bias model, coarse to fine; each level's median is shrunk
# towards the level above by SHRINK pseudo-observations.
BIAS_LEVELS = [
    ["horizon", "gps"],
    ["horizon", "gps", "bus_stop_code", "service_no"],
    ["horizon", "gps", "bus_stop_code", "service_no", "local_hour"],
]
SHRINK = 20.0


@dataclass
class BiasModel:
    """Learned bias tables: the global median and one table per level."""

    global_median: float
    levels: list[DataFrame]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``bias_minutes``: each level's shrunk median where the group was seen in training."""
        out = rows.withColumn("bias_minutes", F.lit(self.global_median))
        for keys, table in zip(BIAS_LEVELS, self.levels):
            out = out.join(table, keys, "left").select(
                *[c for c in out.columns if c != "bias_minutes"],
                F.when(
                    F.col("_n").isNotNull(),
                    (F.col("_n") * F.col("_median") + F.lit(SHRINK) * F.col("bias_minutes")) / (F.col("_n") + F.lit(SHRINK)),
                ).otherwise(F.col("bias_minutes")).alias("bias_minutes"),
            )
        return out


def fit_bias(train: DataFrame) -> BiasModel:
    """Median error per group at each level, learned from ``train`` by grouped aggregation.

    Medians target absolute error directly and ignore the long tail of very late
    buses; the per-group tables hold one row per group, never the training rows.
    """
    global_median = train.select(F.percentile("error_minutes", F.lit(0.5))).collect()[0][0]
    levels = [
        train.groupBy(*keys).agg(
            F.count(F.lit(1)).cast("double").alias("_n"),
            F.percentile("error_minutes", F.lit(0.5)).alias("_median"),
        )
        for keys in BIAS_LEVELS
    ]
    return BiasModel(float(global_median or 0.0), levels)


def eta_bias_model(predictions: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> FittedModel:
    """Learn the typical error (minutes late) and correct held-out predictions by it.

    The result has, per held-out scored prediction, the learned bias, the corrected
    arrival and both errors, so accuracy before and after the correction can be
    compared directly.
    """
    rows = eta_bias_features(predictions, settings)
    train, test = split_by_call(rows, "arrived_at", settings)
    model = fit_bias(train)
    bias = F.col("bias_minutes")
    corrected = F.timestamp_micros(F.unix_micros("predicted_arrival") + (bias * F.lit(60_000_000)).cast("long"))
    scored = model.apply(test).select(
        "call_id", "polled_at", "bus_stop_code", "service_no", "horizon", "is_monitored",
        F.col("local_hour").cast("int").alias("local_hour"), "predicted_arrival", "arrived_at",
        "error_minutes",
        F.round(bias, 2).alias("bias_minutes"),
        corrected.alias("corrected_arrival"),
        F.round(micros_between("arrived_at", corrected) / F.lit(60_000_000.0), 2).alias("corrected_error_minutes"),
    )
    return FittedModel(model, scored)


def ghost_features(observations: DataFrame, calls: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per sighting of a resolved call, with what was known at that sighting.

    Features use only the sightings so far: minutes away, GPS flag, slot, how many
    times the bus has been seen, how far its ETA has drifted since first seen, and
    the local hour.  The label is whether the call finally vanished.
    """
    w = Window.partitionBy(*CALL_KEY).orderBy("polled_at")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sightings = observations.select(
        "call_id", *CALL_KEY, "polled_at", "slot",
        F.col("minutes_away").cast("double").alias("minutes_away"),
        F.coalesce(F.col("is_monitored").cast("double"), F.lit(0.0)).alias("gps"),
        F.row_number().over(w).cast("double").alias("n_seen"),
        (micros_between("eta", F.first("eta").over(so_far)) / F.lit(60_000_000.0)).alias("drift_minutes"),
        local_hour("polled_at", settings).cast("string").alias("local_hour"),
    )
    resolved = calls.where(F.col("outcome").isin("arrived", "vanished")).select(
        *CALL_KEY, "last_seen_at", (F.col("outcome") == F.lit("vanished")).cast("double").alias("vanished")
    )
    return sightings.join(resolved, CALL_KEY, "inner").withColumn("slot", F.col("slot").cast("double"))


def ghost_risk_model(observations: DataFrame, calls: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> FittedModel:
    """Learn the chance a predicted bus vanishes, and score held-out sightings.

    Vanished buses are the rare class, so training rows are weighted inversely to
    their class frequency.
    """
    # splitting, weighing, indexing, fitting and scoring each read the features
    rows = checkpointed(ghost_features(observations, calls, settings))
    train, test = split_by_call(rows, "last_seen_at", settings)
    rate = train.select(F.avg("vanished")).scalar()
    weighted = train.withColumn(
        "weight", F.when(F.col("vanished") == 1.0, F.lit(0.5) / rate).otherwise(F.lit(0.5) / (F.lit(1.0) - rate))
    )
    cats, vecs = _categorical(["local_hour"])
    assemble = VectorAssembler(
        inputCols=["minutes_away", "gps", "slot", "n_seen", "drift_minutes"] + vecs, outputCol="features"
    )
    clf = LogisticRegression(
        featuresCol="features", labelCol="vanished", weightCol="weight", regParam=0.01, maxIter=50
    )
    model = Pipeline(stages=cats + [assemble, clf]).fit(weighted)
    scored = model.transform(test).select(
        "call_id", "polled_at", "bus_stop_code", "service_no", "slot", "minutes_away", "n_seen",
        "drift_minutes", "vanished",
        F.round(vector_to_array(F.col("probability"))[1], 4).alias("vanish_risk"),
    )
    return FittedModel(model, scored)


def area_under_roc(scored: DataFrame) -> float:
    """Held-out ranking quality of the ghost-risk scores (0.5 is chance)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="vanish_risk", labelCol="vanished")
    return evaluator.evaluate(scored)
