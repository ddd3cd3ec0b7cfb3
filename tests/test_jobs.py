"""Jobs over the smallest table set, checked against DuckDB and the
contracts' laws."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from cohortlens.plans import deployed, features, profiling, records, streams, uploads
from cohortlens.streaming.upsert import current_table, upsert_batches


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for t in ("student_records", "model_trees", "model_features", "outcome_classes"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con.sql(sql).fetchall()


def _norm(rows):
    """Sorted by everything but floats, which compare with a tolerance."""
    rows = sorted(map(tuple, rows), key=lambda r: repr([v for v in r if not isinstance(v, float)]))
    return [tuple(pytest.approx(v, abs=2e-6) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("fn,sql", [
    (features.approval_by_outcome, features.APPROVAL_BY_OUTCOME_SQL),
    (features.label_index, features.LABEL_INDEX_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (deployed.gain_importance, deployed.GAIN_IMPORTANCE_SQL),
])
def test_against_duckdb(spark, sf001, fn, sql):
    got = sorted(map(tuple, fn(spark, sf001).collect()), key=lambda r: repr([v for v in r if not isinstance(v, float)]))
    assert got == _norm(_duck(sf001, sql))


def test_quarantine_against_duckdb(spark, sf001):
    got = sorted((r.record_id, r.target, r.reason) for r in records.quarantine_invalid_records(spark, sf001).collect())
    want = sorted((r[0], r[2], r[3]) for r in _duck(sf001, records.QUARANTINE_SQL))
    assert got == want


def test_sample_n(spark, sf001):
    s = features.sample_n(spark, sf001, n=100)
    ids = [r.record_id for r in s.collect()]
    assert len(ids) == len(set(ids)) == 100


def test_stream_upsert_equals_ingest(spark, sf001, tmp_path):
    s = streams.stream_upsert_student_records(spark, sf001, out_dir=str(tmp_path / "stream"))
    b = records.ingest_student_records(spark, sf001, out_dir=str(tmp_path / "ingest")).drop("usable", "reason")
    assert s.count() == b.count()
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_restarted_upsert_reads_only_new_files(spark, sf001, tmp_path):
    table, out = str(tmp_path / "student_records.parquet"), str(tmp_path / "state")
    rows = spark.read.parquet(os.path.join(sf001, "student_records.parquet"))
    old, new = rows.where("record_id % 3 != 0"), rows.where("record_id % 3 = 0")
    old.coalesce(1).write.parquet(table)
    streams.stream_upsert_student_records(spark, str(tmp_path), out_dir=out)
    before = spark.read.parquet(f"{out}/table").count()
    new.coalesce(1).write.mode("append").parquet(table)
    current = streams.stream_upsert_student_records(spark.newSession(), str(tmp_path), out_dir=out)
    after = spark.read.parquet(f"{out}/table").count()
    assert after - before == new.select("record_id").distinct().count()
    assert current.count() == rows.select("record_id").distinct().count()


def test_upserts_are_folded_into_whole_copies(spark, tmp_path):
    deliveries, table = str(tmp_path / "deliveries"), str(tmp_path / "table")
    for key, version in [(1, 5), (2, 1), (1, 3), (2, 4), (3, 1)]:
        rows = spark.createDataFrame([(key, version)], "record_id long, loaded_at long")
        rows.coalesce(1).write.mode("append").parquet(deliveries)
    upsert_batches(spark, deliveries, rows.schema, table, str(tmp_path / "checkpoint"), max_files_per_trigger=1, compact_every=2)
    stored = spark.read.parquet(table)
    assert {r.batch for r in stored.where("whole = 1").collect()} == {1, 3}
    assert sorted(map(tuple, current_table(spark, table).collect())) == [(1, 5), (2, 4), (3, 1)]


def test_streamed_predictions_equal_the_batch_whatever_arrives_first(spark, sf001, tmp_path):
    for name in ("model_trees", "model_features", "outcome_classes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    lines, out = spark.read.parquet(f"{sf001}/upload_lines.parquet"), str(tmp_path / "state")
    late = "line_no = 1 and upload_id % 2 = 0 or line_no % 3 = 0"
    table = str(tmp_path / "upload_lines.parquet")
    lines.where(f"not ({late})").coalesce(1).write.parquet(table)
    streams.stream_prediction_summary(spark, str(tmp_path), out_dir=out)
    lines.where(late).coalesce(1).write.mode("append").parquet(table)
    got = streams.stream_prediction_summary(spark, str(tmp_path), out_dir=out)
    want = uploads.score_uploads_batch(spark, sf001).groupBy("PredictedOutcome").agg(
        F.count("*"), F.count_if("DropoutRiskFlag"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_feature_defaults_examples(spark):
    from cohortlens.operators.profile import category_modes, exact_medians

    df = spark.createDataFrame([(3, 1.0), (3, 2.0), (1, 3.0), (1, 10.0), (2, None)], "c bigint, x double")
    assert category_modes(df, ["c"]).collect()[0].default_value == 1.0
    assert exact_medians(df, ["x"]).collect()[0].median == 2.5
    hot = spark.createDataFrame([(1.0,)] * 95 + [(float(i),) for i in range(2, 7)], "x double")
    assert exact_medians(hot, ["x"]).collect()[0].median == 1.0
