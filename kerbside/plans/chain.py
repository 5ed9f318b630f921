"""The derived relations of one snapshot log and reference table, built lazily.

``ReliabilityChain`` wires the operators together exactly once per relation, so
a query asking for headways and another asking for predictions over the same
chain share one logical plan for the tracking part.  Nothing is computed until
an action runs; ``persist_tracking`` materialises the observations when several
outputs are written from the same chain.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import network, reliability, staging, tracking
from kerbside.settings import DEFAULT_SETTINGS, Settings
from kerbside.sources.tables import read_table


class ReliabilityChain:
    def __init__(
        self,
        snapshots: DataFrame,
        reference: DataFrame | None = None,
        journeys: DataFrame | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.snapshots = snapshots
        self.reference = reference
        self.journeys_input = journeys
        self.settings = settings

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> "ReliabilityChain":
        return cls(
            read_table(spark, root, "bus_snapshots"),
            read_table(spark, root, "reference_records"),
            read_table(spark, root, "journeys"),
            settings,
        )

    @classmethod
    def from_built(
        cls, spark: SparkSession, built: str, root: str, settings: Settings = DEFAULT_SETTINGS
    ) -> "ReliabilityChain":
        """A chain over tables a previous build wrote under ``built``: no JSON is parsed again.

        ``root`` still provides the stored snapshot log (for its newest poll time) and the
        journey definitions.
        """
        from kerbside.plans.build import read_built

        chain = cls.from_tables(spark, root, settings)
        for attr, name in [
            ("arrivals", "flatten_arrivals"), ("stops", "stage_stops"), ("routes", "stage_routes"),
            ("services", "stage_services"), ("observations", "track_observations"), ("calls", "bus_calls"),
            ("predictions", "score_predictions"), ("schedule", "headways_vs_schedule"),
            ("dim_stops", "dim_stops"), ("dim_routes", "dim_routes"), ("journey_legs", "journey_legs"),
        ]:
            chain.__dict__[attr] = read_built(spark, f"{built.rstrip('/')}/{name}")
        chain.__dict__["tracking_arrivals"] = chain.arrivals.select(*staging.TRACKING_COLUMNS)
        return chain

    # staging
    @cached_property
    def arrivals(self) -> DataFrame:
        return staging.flatten_arrivals(self.snapshots)

    @cached_property
    def tracking_arrivals(self) -> DataFrame:
        return staging.flatten_arrivals(self.snapshots, staging.TRACKING_COLUMNS)

    @cached_property
    def stops(self) -> DataFrame:
        return staging.stage_stops(self.reference)

    @cached_property
    def routes(self) -> DataFrame:
        return staging.stage_routes(self.reference)

    @cached_property
    def services(self) -> DataFrame:
        return staging.stage_services(self.reference)

    # tracking
    @cached_property
    def polls(self) -> DataFrame:
        return tracking.pivot_polls(self.tracking_arrivals, self.settings)

    @cached_property
    def aligned(self) -> DataFrame:
        return tracking.align_polls(self.polls)

    @cached_property
    def sessions(self) -> DataFrame:
        return tracking.sessionize_polls(self.aligned, self.settings)

    @cached_property
    def observations(self) -> DataFrame:
        return tracking.track_observations(self.sessions)

    def persist_tracking(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "ReliabilityChain":
        """Keep the staged predictions and observations once computed.

        For jobs that derive several outputs (calls, predictions, headways, GPS
        shares) from one log: the JSON is parsed once and the tracking windows run
        once, instead of once per output.  Lost blocks are recomputed from lineage.
        """
        arrivals = self.arrivals.persist(level)
        self.__dict__["arrivals"] = arrivals
        self.__dict__["tracking_arrivals"] = arrivals.select(*staging.TRACKING_COLUMNS)
        self.__dict__["observations"] = self.observations.persist(level)
        return self

    # reliability facts
    @cached_property
    def calls(self) -> DataFrame:
        return reliability.bus_calls(self.observations, self.settings)

    @cached_property
    def predictions(self) -> DataFrame:
        return reliability.score_predictions(self.observations, self.settings)

    @cached_property
    def headways(self) -> DataFrame:
        return reliability.headways(self.calls, self.settings)

    @cached_property
    def directions(self) -> DataFrame:
        return reliability.stop_directions(self.routes)

    @cached_property
    def schedule(self) -> DataFrame:
        return reliability.headways_vs_schedule(self.headways, self.directions, self.services, self.settings)

    # network
    @cached_property
    def dim_stops(self) -> DataFrame:
        return network.dim_stops(self.stops, self.routes, self.arrivals, self.snapshots, self.settings)

    @cached_property
    def dim_routes(self) -> DataFrame:
        return network.dim_routes(self.routes, self.stops, self.services)

    @cached_property
    def journey_legs(self) -> DataFrame:
        return network.journey_legs(self.journeys_input, self.dim_routes)
