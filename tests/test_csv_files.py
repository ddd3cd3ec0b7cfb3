"""Folders of CSV files; all files are made up for the test."""

import pytest

from cohortlens.schema import RAW_COLUMNS, RAW_TARGET, STORED_COLUMNS
from cohortlens.sources.csv_files import read_student_files

NAMES = ["record_id", *RAW_COLUMNS, RAW_TARGET]


def write(path, names, rows):
    path.write_text("\n".join(";".join(row[name] for name in names) for row in [dict(zip(NAMES, NAMES)), *rows]) + "\n", encoding="utf-8")


def row(record_id, target, fill="1"):
    return {name: fill for name in NAMES} | {"record_id": record_id, "GDP": "-0.5", "Target": target}


def test_columns_follow_each_files_header(spark, tmp_path):
    write(tmp_path / "a.csv", NAMES, [row("1", '"a;b ""c""\nd"'), row("2", " Graduate "), row("", "None", "NA")])
    write(tmp_path / "b.csv", NAMES[::-1], [row("3", "Dropout"), row("3", "Dropout")])
    table = read_student_files(spark, str(tmp_path))
    assert table.columns == ["record_id", *STORED_COLUMNS, "target"]
    got = sorted(((r.record_id or 0, r.target, r.gdp, r.course, r.admission_grade) for r in table.collect()), key=lambda r: r[0])
    assert got == [(0, None, -0.5, None, None), (1, 'a;b "c"\nd', -0.5, 1, 1.0), (2, " Graduate ", -0.5, 1, 1.0),
                   (3, "Dropout", -0.5, 1, 1.0), (3, "Dropout", -0.5, 1, 1.0)]


def test_a_file_without_a_column_fails(spark, tmp_path):
    write(tmp_path / "a.csv", NAMES, [row("1", "Dropout")])
    write(tmp_path / "b.csv", NAMES[:-1], [row("2", "Dropout")])
    with pytest.raises(Exception, match="missing in the header of .*b.csv"):
        read_student_files(spark, str(tmp_path)).collect()
