"""Keep a current-records table up to date from a stream of deliveries.

Each micro-batch is reduced to the latest version per key and stored under its
batch number. Every ``compact_every`` batches the table so far is folded into
one whole copy, so a read merges that copy with a bounded number of batches.
The latest version wins whatever the batch boundaries or arrival order: a late,
older version changes nothing, and exact repeats collapse. The streaming
checkpoint makes a restart resume after the last committed batch; a batch
retried after a failure replaces what its first try left.

Batches and copies older than the newest whole copy are no longer read. They
stay until whoever owns the folder clears them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.operators.records import latest_versions
from cohortlens.sources.tables import with_instants


def upsert_batches(spark: SparkSession, source_path: str, schema: StructType, table_dir: str,
                   checkpoint_dir: str, key: str = "record_id", version: str = "loaded_at",
                   max_files_per_trigger: int | None = None, compact_every: int = 16) -> None:
    """Run the upsert stream over every file available now, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    table_dir = table_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_versions(with_instants(batch), key, version)
        latest.write.mode("overwrite").parquet(f"{table_dir}/whole=0/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            table = current_table(batch.sparkSession, table_dir, key, version, before=batch_id)
            table.write.mode("overwrite").parquet(f"{table_dir}/whole=1/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, table_dir: str, key: str = "record_id", version: str = "loaded_at",
                  before: int | None = None) -> DataFrame:
    """The latest version of every key over all committed batches.

    ``before`` leaves out whole copies made at that batch or later.
    """
    parts = spark.read.parquet(table_dir)
    whole = F.col("whole") == 1
    copies = parts.where(whole if before is None else whole & (F.col("batch") < before))
    newest = copies.agg(F.max("batch")).first()[0]
    if newest is None:
        newest = -1
    needed = parts.where((whole & (F.col("batch") == newest)) | (~whole & (F.col("batch") > newest)))
    return latest_versions(needed.drop("whole", "batch"), key, version)
