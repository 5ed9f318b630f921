"""Tables split by date that change together.

A version names, for every table and date, the folder with its rows.  Changing a date writes
a new folder, and one commit record then makes all new folders visible at once: a reader sees
the tables before a change or after it, never a mix, and dates that don't change are neither
read nor written.  One writer at a time is assumed.  Folders of older versions stay, so that
running readers can finish; expire them with the storage's own rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DAY = "log_day"


class Version:
    """A state of the tables.  ``replace`` prepares the next one, which ``commit`` makes current."""

    def __init__(self, tables: "DatedTables", number: int, contents: dict[str, dict]):
        self.tables, self.number = tables, number
        self.contents = {name: {"schema": table["schema"], "days": dict(table["days"])} for name, table in contents.items()}

    def days(self, name: str) -> dict[str, str]:
        """Each date (ISO) of a table with the folder that holds it."""
        return self.contents[name]["days"] if name in self.contents else {}

    def read(self, name: str, days: Collection[str] | None = None) -> DataFrame:
        """A table, or only its rows of the given dates."""
        spark = self.tables.spark
        schema = StructType.fromJson(json.loads(self.contents[name]["schema"]))
        folders = [folder for day, folder in self.days(name).items() if days is None or day in days]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def replace(self, name: str, rows: DataFrame, days: Collection[str]) -> None:
        """Let ``rows``, whose column ``log_day`` says where each belongs, take the place of the given dates."""
        folder = f"{self.tables.root}/data/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy(DAY).parquet(folder)
        kept = {day: old for day, old in self.days(name).items() if day not in days}
        present = self.tables.spark.read.schema(rows.schema).parquet(folder).select(F.col(DAY).cast("string")).distinct().collect()
        written = {day: f"{folder}/{DAY}={day}" for (day,) in present}
        self.contents[name] = {"schema": rows.drop(DAY).schema.json(), "days": kept | written}

    def commit(self) -> None:
        self.tables.spark.createDataFrame([(self.number + 1, json.dumps(self.contents))], "number long, contents string").coalesce(1).write.mode(
            "append").json(self.tables.commits)


class DatedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits = f"{self.root}/commits"

    def current(self) -> Version:
        """The last committed version; an empty one if there is none."""
        try:
            last = self.spark.read.schema("number long, contents string").json(self.commits).agg(F.max(F.struct("number", "contents"))).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return Version(self, last["number"], json.loads(last["contents"])) if last else Version(self, 0, {})
