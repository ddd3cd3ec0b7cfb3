"""Tables for acting on dropout risk: thresholds, ranked lists, changes and plans.

Every function takes records with a probability ``p`` already computed, so the
model runs once per record (or per tried change).
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cohortlens.operators.ensemble import TreeEnsemble, batch_matrix, predict_proba, score_tables, softmax

#: Changes that support can bring about: feature and its new value.
SUPPORT = {"debtor": 0, "tuition_fees_up_to_date": 1, "scholarship_holder": 1}


def with_probability(df: DataFrame, model: TreeEnsemble, class_name: str = "Dropout", name: str = "p") -> DataFrame:
    """df with the model's probability of one class."""
    scored = predict_proba(df, model, "_probs")
    return scored.withColumn(name, F.element_at("_probs", model.class_names.index(class_name) + 1)).drop("_probs")


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def threshold_report(df: DataFrame, positive: Column) -> DataFrame:
    """For every threshold from 0 to 100 percent: records with ``p`` at or above
    it, those of them that are ``positive``, precision and recall.

    Records are counted once, by the highest threshold they reach; the 101
    counts are then added up from the top.
    """
    near = F.floor(F.col("p") * 100)
    reached = F.when(F.col("p") >= (near + 1) / 100, near + 1).when(F.col("p") < near / 100, near - 1).otherwise(near)
    counts = df.groupBy(reached.cast("bigint").alias("threshold_pct")).agg(F.count("*").alias("records"), F.count_if(positive).alias("hits"))
    above = Window.orderBy(F.desc("threshold_pct"))
    summed = df.sparkSession.range(101).withColumnRenamed("id", "threshold_pct").join(F.broadcast(counts), "threshold_pct", "left").select(
        "threshold_pct", *(F.sum(F.coalesce(name, F.lit(0))).over(above).alias(name) for name in ("records", "hits")),
        F.coalesce(F.sum("hits").over(Window.partitionBy()), F.lit(0)).alias("all_hits"))
    return summed.select("threshold_pct", F.col("records").alias("flagged"), F.col("hits").alias("positives_flagged"),
                         _share(F.col("hits"), F.col("records")).alias("precision"), _share(F.col("hits"), F.col("all_hits")).alias("recall"))


def rank_in_groups(df: DataFrame, group: str, key: str, ranges: int = 1000) -> DataFrame:
    """df with ``rank`` within each group by descending ``p``, ties by key; a null group is one too.

    A large group is ranked in many tasks: inside narrow ranges of ``p``, each
    starting after the records that the ranges above it hold.
    """
    ranged = df.withColumn("_range", F.floor(F.col("p") * ranges))
    higher = Window.partitionBy(group).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(group, "_range").agg(F.count("*").alias("_n")).select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(F.desc("p"), key))
    return ranged.withColumn("_rank", inside).join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of"))).select(
        *df.columns, (F.col("_before") + F.col("_rank")).alias("rank"))


def group_report(df: DataFrame, attributes: list[str], positive: Column, threshold: float = 0.60) -> DataFrame:
    """How the flag treats each group of each attribute: records, positives, flagged
    ones, the share of positives it catches and of the others it flags by mistake.

    All attributes are counted in one pass, before the shuffle.
    """
    groups = F.explode(F.array(*(F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in attributes)))
    judged = df.select(groups.alias("own"), positive.alias("positive"), (F.col("p") >= threshold).alias("flag"))
    counts = judged.groupBy("own.attribute", "own.value").agg(
        F.count("*").alias("records"), F.count_if("positive").alias("positives"), F.count_if("flag").alias("flagged"),
        F.count_if(F.col("flag") & F.col("positive")).alias("caught"))
    return counts.select("attribute", "value", "records", "positives", "flagged", _share(F.col("caught"), F.col("positives")).alias("caught_share"),
                         _share(F.col("flagged") - F.col("caught"), F.col("records") - F.col("positives")).alias("false_alarm_share"))


def flag_changes(versions: DataFrame, key: str, version: str, threshold: float = 0.60) -> DataFrame:
    """Records whose flag differs between their two versions: both versions' ``p`` and ``raised`` or ``cleared``.

    versions has ``age`` 1 for the latest and 2 for the one before; records that lack either have no row.
    """
    def of(age: int, name: str) -> Column:
        return F.max(F.when(F.col("age") == age, F.col(name)))

    both = versions.groupBy(key).agg(of(2, version).alias(f"previous_{version}"), of(1, version).alias(version), of(2, "p").alias("previous_p"), of(1, "p").alias("p"))
    now, then = F.col("p") >= threshold, F.col("previous_p") >= threshold
    return both.where(now != then).withColumn("change", F.when(now, "raised").otherwise("cleared"))


def monthly_history(versions: DataFrame, group: str, flag: Column, last: date | None) -> DataFrame:
    """Per month up to ``last`` and group: the records standing at the month's end, and how many of them have ``flag``.

    A version stands from its ``month`` on, until the month before ``until`` if
    that isn't null. It is counted where it starts and taken off where it ends,
    so the work doesn't grow with the months between.
    """
    change = F.when(flag, 1).otherwise(0)
    steps = versions.select(group, F.explode(F.array(
        F.struct(F.col("month").alias("month"), F.lit(1).alias("n"), change.alias("flagged")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("n"), (-change).alias("flagged")))).alias("step")).select(group, "step.*")
    sums = steps.where("month is not null").groupBy(group, "month").agg(F.sum("n").alias("n"), F.sum("flagged").alias("flagged"))
    # From here on there is one row per group and month with a change.
    upto = Window.partitionBy(group).orderBy("month")
    end = F.coalesce(F.add_months(F.lead("month").over(upto), -1), F.lit(last).cast("date"))
    standing = sums.select(group, F.sequence("month", end, F.expr("interval 1 month")).alias("months"),
                           F.sum("n").over(upto).alias("records"), F.sum("flagged").over(upto).alias("flagged"))
    return standing.where("records > 0").select(F.explode("months").alias("month"), group, "records", "flagged")


def support_plans(df: DataFrame, model: TreeEnsemble, key: str, threshold: float = 0.60, changes: dict[str, int] = SUPPORT,
                  class_name: str = "Dropout") -> DataFrame:
    """For each flagged record, the fewest changes that take ``p`` below the threshold.

    Returns key, p, changes and new_p; the last two are null if no set of
    changes helps. Equally small sets are ordered by the new ``p``, then by the
    order of ``changes``. A feature that has its new value already can't change.
    Sets are tried where a record lies, larger ones only if no smaller one helps.
    """
    cols, risk_class = list(model.columns), model.class_names.index(class_name)
    names = [name for name in changes if name in cols]
    sets = [list(chosen) for n in range(1, len(names) + 1) for chosen in combinations(names, n)]
    shipped = df.sparkSession.sparkContext.broadcast(model)

    def tried(batches):
        tables = score_tables(shipped.value)
        for b in batches:
            x = batch_matrix(b, cols)
            best, new_p = np.zeros(len(x), dtype=np.int64), np.full(len(x), np.inf)
            for number, chosen in enumerate(sets, 1):
                at, values = [cols.index(name) for name in chosen], [changes[name] for name in chosen]
                smaller = np.array([0, *map(len, sets)])[best]
                rows = np.flatnonzero(((best == 0) | (smaller == len(chosen))) & (x[:, at] != values).all(axis=1))
                changed = x[rows]
                changed[:, at] = values
                p = softmax(tables.margins(changed))[:, risk_class]
                helps = (p < threshold) & (p < new_p[rows])
                best[rows[helps]], new_p[rows[helps]] = number, p[helps]
            none = best == 0
            yield pa.RecordBatch.from_arrays([b.column("_key"), b.column("_p"), pa.array(best, mask=none), pa.array(new_p, mask=none)],
                                             names=["_key", "_p", "_set", "new_p"])

    flagged = df.where(F.col("p") >= threshold).select(F.col(key).alias("_key"), F.col("p").alias("_p"), *cols)
    plans = flagged.mapInArrow(tried, StructType([*flagged.schema.fields[:2], StructField("_set", LongType()), StructField("new_p", DoubleType())]))
    return plans.select(F.col("_key").alias(key), F.col("_p").alias("p"), F.get(F.lit(sets), F.col("_set").cast("int") - 1).alias("changes"), "new_p")
