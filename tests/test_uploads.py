"""Rules of upload parsing on made-up files, and scored files read back."""

import csv
import glob

import pytest

from cohortlens.plans import uploads as jobs
from cohortlens.schema import RAW_COLUMNS, RAW_SEMESTER_COUNTS
from cohortlens.sources import uploads


def test_line_rules(spark):
    n = len(RAW_COLUMNS)
    lines = ['\ufeff"' + '"\t"'.join(RAW_COLUMNS) + '"', "\t" * (n - 1), "", "\t".join(["1"] * n), "\t".join(["120.5d"] + ["1"] * (n - 1))]
    df = spark.createDataFrame([(1, "f.csv", None, i + 1, line) for i, line in enumerate(lines)],
                               "upload_id long, file_name string, received_at timestamp, line_no long, line string")
    rows, rejected_uploads, rejected_lines = uploads.parse(df)
    assert rejected_uploads.count() == 0
    assert sorted(r.line_no for r in rows.collect()) == [2, 4]
    assert [r.line_no for r in rejected_lines.collect()] == [5]
    assert uploads.dialects(df).first().data_lines == 3


def test_columns_are_matched_to_features_and_all_missing_ones_told(spark, tmp_path):
    counts = ";".join(RAW_SEMESTER_COUNTS)
    lines = [(1, "a", None, 1, f"\ufeffCourse;{counts};\"Admission  grade\""), (2, "b", None, 1, f"course;{counts[:counts.rindex(';')]}")]
    spark.createDataFrame(lines, "upload_id long, file_name string, received_at timestamp, line_no long, line string").write.parquet(
        str(tmp_path / "upload_lines.parquet"))
    spark.createDataFrame([(0, "Course"), (1, "Admission grade\t"), (2, "approval_ratio_1st")], "position long, feature string").write.parquet(
        str(tmp_path / "model_features.parquet"))
    found = {(r.upload_id, r.position): r.input_name for r in jobs.align_features(spark, str(tmp_path)).collect()}
    assert found == {(1, 0): "\ufeffCourse", (1, 1): "Admission  grade", (1, 2): "approval_ratio_1st", (2, 0): None, (2, 1): None, (2, 2): None}
    missing = {r.upload_id: (r.missing, r.ok) for r in jobs.check_required_columns(spark, str(tmp_path)).collect()}
    assert missing == {1: ([], True), 2: ([RAW_SEMESTER_COUNTS[-1]], False)}


def test_scored_files_read_back(spark, sf001, tmp_path):
    written = jobs.write_scored_csv(spark, sf001, str(tmp_path / "out"))
    scores = {}
    for r in jobs.score_uploads_batch(spark, sf001).orderBy("upload_id", "line_no").collect():
        scores.setdefault(r.upload_id, []).append(r)
    source = {(r.upload_id, r.line_no): r.line for r in spark.read.parquet(f"{sf001}/upload_lines.parquet").collect()}
    files = {int(path.split("upload_id=")[1].split("/")[0]): path for path in glob.glob(f"{tmp_path}/out/upload_id=*/*.txt")}
    assert set(scores) <= set(files) and written.count() == sum(len(rows) for rows in scores.values()) + len(files)
    for upload, rows in scores.items():
        with open(files[upload], encoding="utf-8", newline="") as file:
            found = list(csv.DictReader(file))
        assert len(found) == len(rows)
        delimiter = max(",;\t|", key=source[upload, 1].count)
        for got, row in zip(found, rows, strict=True):
            assert got["PredictedOutcome"] == row.PredictedOutcome and got["DropoutRiskFlag"] == str(row.DropoutRiskFlag)
            assert float(got["P(Dropout)"]) == pytest.approx(row["P(Dropout)"], abs=1e-9)
            fields = next(csv.reader([source[upload, row.line_no]], delimiter=delimiter))
            assert [v for v in got.values()][:len(fields)] == [v if v not in ("NA", "N/A", "NaN", "nan", "NULL", "null", "None") else "" for v in fields]
