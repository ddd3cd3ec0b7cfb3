"""Folders of student CSV files, read as one typed table.

Files may order their columns differently. Quoted fields may hold line breaks,
so one task reads a whole file from its start and meets the header first: the
data is read once, and every column is picked by the name its own file gives
it. Deliver large exports as several files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schema import RAW_COLUMNS, RAW_TARGET, RECORD_KEY, TARGET, clean_name, stored_name, stored_type
from cohortlens.sources.uploads import null_token


def columns_by_header(rows: DataFrame, names: list[str]) -> DataFrame:
    """The named columns of CSV records, in this order and under their stored names.

    rows holds the fields of every record, headers included, and last the file
    it is from; a file's records follow each other from the first on.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places = None, []
        for batch in batches:
            files = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            begins = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1)] if len(files) else []
            for start, end in zip(begins, [*begins[1:], len(files)]):
                part = batch.slice(start, end - start)
                if files[start] != file:
                    file = files[start]
                    header = [clean_name(field[0].as_py() or "") for field in part.columns[:-1]]
                    if header[-1]:
                        raise ValueError(f"{file} has more than {len(header) - 1} columns")
                    if lacking := [name for name in names if name not in header]:
                        raise ValueError(f"{', '.join(lacking)} missing in the header of {file}")
                    places = [header.index(name) for name in names]
                    part = part.slice(1)
                yield pa.RecordBatch.from_arrays([part.column(i) for i in places], list(map(stored_name, names)))

    return rows.mapInArrow(pick, ", ".join(f"{stored_name(name)} string" for name in names))


def read_student_files(spark: SparkSession, path: str, delimiter: str = ";", most_columns: int = 100) -> DataFrame:
    """record_id, the raw columns under their stored names, and target, one row per CSV record.

    Missing-value texts become null and other columns are left out. A file
    whose header lacks one of the columns or has more than most_columns, or a
    value that is no number where one belongs, fails the job with an error that
    names it.
    """
    fields = ", ".join(f"field_{i} string" for i in range(most_columns + 1))
    rows = spark.read.schema(fields).csv(path, sep=delimiter, quote='"', escape='"', multiLine=True).select("*", "_metadata.file_path")
    records = columns_by_header(rows, [RECORD_KEY, *RAW_COLUMNS, RAW_TARGET])
    return records.select(null_token(F.col(RECORD_KEY)).cast("bigint").alias(RECORD_KEY),
                          *(null_token(F.col(name)).cast(stored_type(name)).alias(name) for name in map(stored_name, RAW_COLUMNS)),
                          null_token(F.col(stored_name(RAW_TARGET))).alias(TARGET))
