"""Running counts of predicted outcomes over uploads that arrive as a stream.

Lines can be parsed only with their upload's header, which may arrive later.
A stream-stream join on the upload holds lines and headers in its checkpointed
state until they meet, in whatever order. It has no watermark, because a
header may be any time late, so the state grows with the uploads; clusters
should keep it in the RocksDB state store.

Each micro-batch stores its own counts under its batch number. A batch retried
after a failure replaces them, so their sum counts every line once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.scoring import OUTCOME, prediction_summary
from cohortlens.sources.tables import with_instants


def count_predictions(lines: DataFrame, score: Callable[[DataFrame], DataFrame], counts_dir: str,
                      checkpoint_dir: str) -> None:
    """Score the streamed upload lines available now and store their counts.

    ``score`` takes upload lines, headers among them, and returns scored ones.
    """
    header = lines.where("line_no = 1").select("upload_id", F.col("line").alias("header"))
    matched = lines.where("line_no > 1").join(header, "upload_id")

    def count(batch: DataFrame, batch_id: int) -> None:
        batch = with_instants(batch).persist()
        headers = batch.withColumn("line", F.col("header")).withColumn("line_no", F.lit(1).cast("bigint")).dropDuplicates(
            ["upload_id"])
        scored = score(batch.unionByName(headers).drop("header"))
        prediction_summary(scored, "lines").write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")
        batch.unpersist()

    query = (matched.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def predictions_so_far(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Lines and flagged lines per predicted outcome over all batches."""
    return spark.read.parquet(counts_dir).groupBy(OUTCOME).agg(
        F.sum("lines").alias("lines"), F.sum("flagged").alias("flagged"))
