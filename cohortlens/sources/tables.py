"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``).

    Times are stored as UTC instants without a zone; they are read as Spark
    timestamps so that every job sees one time type. Parquet keeps filters
    and column pruning at the scan, so callers should select and filter
    before anything that blocks pushdown.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    if "timestamp_ntz" not in dict(df.dtypes).values():
        return df
    # The stored microseconds are the instant, so reading them as one needs no conversion of each row.
    return spark.read.schema(StructType([StructField(f.name, TimestampType() if f.dataType == TimestampNTZType() else f.dataType)
                                         for f in df.schema])).parquet(path)


def with_instants(df: DataFrame) -> DataFrame:
    """Zone-less timestamps become (UTC) timestamps; other columns unchanged."""
    ntz = {n for n, t in df.dtypes if t == "timestamp_ntz"}
    if not ntz:
        return df
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def as_instant(n: str):
        # Microseconds since the epoch read as UTC, whatever the session zone.
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(n))).alias(n)

    return df.select(*[as_instant(n) if n in ntz else F.col(n) for n in df.columns])
