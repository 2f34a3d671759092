"""Reading the stored tables of a warehouse folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are lazy,
so later filters and projections reach the scan as pushed filters and a pruned schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.functions.numeric import to_micros

TABLES = ["flight_messages", "poll_snapshots", "staged_observations", "flight_rollup",
          "country_summary", "hourly_partials", "model_runs"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def latest_micros(df: DataFrame, column: str) -> int | None:
    """Greatest value of a timestamp column as epoch microseconds (one small aggregate)."""
    row = df.agg(F.max(F.unix_micros(F.col(column))).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def resolve_as_of(df: DataFrame, column: str, as_of=None) -> int | None:
    """The clock of a look-back query: the given ``as_of`` or the newest value of ``column``."""
    if as_of is not None:
        return to_micros(as_of)
    return latest_micros(df, column)
