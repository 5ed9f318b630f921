"""Reading tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbside.sources.storage import new_run_dir, write_table


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: computed once, safe from lost executors."""
    path = new_run_dir(df.sparkSession, job)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
