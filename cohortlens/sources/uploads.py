"""Uploaded CSV files stored one line per row: dialect detection, header
cleaning and typed parsing, all with built-in Spark expressions.

Each upload's line 1 is its header. Its delimiter is the candidate that
occurs most in that line (ties to the earlier candidate). Fields may be
double-quoted, with ``""`` standing for a quote inside a quoted field; a
delimiter inside quotes does not split. Data lines are matched to their
header by ``upload_id`` with a join that adaptive execution broadcasts or
splits when one upload holds most of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import NULL_TOKENS, clean_name
from cohortlens.schema import RAW_COLUMNS, RAW_SEMESTER_COUNTS, RAW_TARGET, stored_name, stored_type
from cohortlens.session import stored

# Candidate delimiters, in tie-breaking order.
DELIMITERS: list[str] = [",", ";", "\t", "|"]

# A decimal number as files write it; casts alone would also take "120.5d".
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_JAVA_QUOTE = {",": ",", ";": ";", "\t": "\\t", "|": "\\|"}


def _split_regex(d: str) -> str:
    """A delimiter followed by an even number of quotes up to the end of the
    line, i.e. one that is not inside a quoted field."""
    # Possessive quantifiers keep the look-ahead linear in the line length.
    return _JAVA_QUOTE[d] + '(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def detect_delimiter(line: Column) -> Column:
    """The candidate occurring most often in ``line``; earlier wins ties."""
    counts = [(d, F.length(line) - F.length(F.replace(line, F.lit(d), F.lit("")))) for d in DELIMITERS]
    best_d, best_n = F.lit(counts[0][0]), counts[0][1]
    for d, n in counts[1:]:
        better = n > best_n
        best_d = F.when(better, F.lit(d)).otherwise(best_d)
        best_n = F.when(better, n).otherwise(best_n)
    return best_d


def split_fields(line: Column, delimiter: Column) -> Column:
    """Fields of a delimited line, without their enclosing quotes.

    Most lines hold no quote; they are cut at every delimiter, without a look ahead.
    """
    plain, quoted = (F.split(line, pattern(DELIMITERS[0]), -1) for pattern in (_JAVA_QUOTE.get, _split_regex))
    for d in DELIMITERS[1:]:
        plain, quoted = (F.when(delimiter == d, F.split(line, pattern(d), -1)).otherwise(other)
                         for pattern, other in ((_JAVA_QUOTE.get, plain), (_split_regex, quoted)))
    return F.when(F.contains(line, F.lit('"')), F.transform(quoted, unquote)).otherwise(plain)


def unquote(field: Column) -> Column:
    """A field without its enclosing quotes, ``""`` turned back into ``"``."""
    quoted = field.rlike('^"(?s:.*)"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_extract(field, '^"((?s:.*))"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def null_token(value: Column) -> Column:
    """NULL when the value is one of the missing-value tokens."""
    return F.when(value.isin(*NULL_TOKENS), F.lit(None)).otherwise(value)


def headers(lines: DataFrame) -> DataFrame:
    """One row per upload: upload_id, file_name, received_at, delimiter,
    raw_names (as written, quotes removed) and columns (cleaned names)."""
    first = lines.where(F.col("line_no") == 1).select("upload_id", "file_name", "received_at", "line")
    # A byte-order mark before a quoted name belongs inside its quotes.
    first = first.withColumn("line", F.regexp_replace("line", '^\ufeff"', '"\ufeff'))
    d = first.withColumn("delimiter", detect_delimiter(F.col("line")))
    raw = split_fields(F.col("line"), F.col("delimiter"))
    return d.select("upload_id", "file_name", "received_at", "delimiter", raw.alias("raw_names")).withColumn(
        "columns", F.transform("raw_names", clean_name))


def header_names(lines: DataFrame) -> DataFrame:
    """One row per upload and header position (from 1): raw and cleaned name."""
    h = headers(lines)
    return h.select("upload_id", "columns", F.posexplode("raw_names").alias("pos", "raw_name")).select(
        "upload_id", (F.col("pos") + 1).cast("bigint").alias("position"), "raw_name",
        F.try_element_at(F.col("columns"), F.col("pos") + 1).alias("clean_name"))


def _absent(names: list[str], columns: Column) -> Column:
    """The given names missing from ``columns``, in the given order."""
    return F.filter(F.array(*[F.lit(n) for n in names]), lambda n: ~F.array_contains(columns, n))


def dialects(lines: DataFrame) -> DataFrame:
    """Per upload: delimiter, cleaned columns, non-empty data line count, the
    raw student columns it lacks, and whether it is accepted."""
    counts = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
              .groupBy("upload_id").agg(F.count(F.lit(1)).alias("data_lines")))
    return _judged_headers(lines).join(counts, "upload_id", "left").select(
        "upload_id", "file_name", "received_at", "delimiter", "columns",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"), "missing", "accepted")


def required_columns(lines: DataFrame, required: list[str] = RAW_SEMESTER_COUNTS) -> DataFrame:
    """Per upload, the required columns absent from its cleaned header
    (exact, case included), all listed at once, and ``ok``."""
    h = headers(lines)
    missing = _absent(required, F.col("columns"))
    return h.select("upload_id", missing.alias("missing"), (F.size(missing) == 0).alias("ok"))


def _judged_headers(lines: DataFrame) -> DataFrame:
    """headers with the raw student columns each upload lacks and whether it
    is accepted (nothing lacking, no two names cleaning alike)."""
    found = headers(lines).withColumn("missing", _absent(RAW_COLUMNS, F.col("columns")))
    unique = F.size(F.array_distinct("columns")) == F.size("columns")
    # A generator, because a filter on accepted would be pushed down to the scan,
    # where Spark evaluates its parts for every line and not only for headers.
    return found.select(F.inline(F.array(F.struct(*found.columns, ((F.size("missing") == 0) & unique).alias("accepted")))))


def _checked_lines(lines: DataFrame) -> DataFrame:
    """Every data line of accepted uploads as typed columns, with ``columns``
    and ``fields`` as the file has them, and ``_reason`` telling why the line
    is rejected (NULL when it is not)."""
    names = [stored_name(raw) for raw in RAW_COLUMNS]
    # Where each column stands is settled once per upload, so a line needs plain lookups only.
    places = F.transform(F.lit([*RAW_COLUMNS, RAW_TARGET]), lambda raw: F.array_position("columns", raw).cast("int"))
    good = _judged_headers(lines).where("accepted").select("upload_id", "delimiter", "columns", places.alias("_places"))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select("upload_id", "line_no", "line")
    staged = data.join(good, "upload_id").select(
        "upload_id", "line_no", "columns", "_places", split_fields(F.col("line"), F.col("delimiter")).alias("fields")).withColumn(
        "_texts", F.transform("fields", null_token))
    # Step 1: the text of every column, null where the file has none. Step 2: its typed
    # value. Later steps refer to them by name, so no lookup or cast is generated twice.
    texts = staged.selectExpr("upload_id", "line_no", "columns", "fields", *(
        f"get(_texts, _places[{i}] - 1) AS _s{i}" for i in range(len(names) + 1)))
    typed = texts.selectExpr("*", *(
        f"CASE WHEN _s{i} RLIKE r'{NUMBER}' THEN try_cast(_s{i} AS {stored_type(name)}) END AS _t{i}" for i, name in enumerate(names)))
    bad = ", ".join(f"CASE WHEN _s{i} IS NOT NULL AND _t{i} IS NULL THEN '{name}' END" for i, name in enumerate(names))
    values = ", ".join(f"_t{i} AS {name}" for i, name in enumerate(names))
    # A generator, because a filter on _reason would be pushed below a plain
    # projection and repeat every lookup and cast inside the predicate.
    return typed.selectExpr(f"""inline(array(struct(
        upload_id, line_no, CASE WHEN size(fields) != size(columns) THEN 'field_count' ELSE 'bad_value:' || coalesce({bad}) END AS _reason,
        {values}, _s{len(names)} AS target, columns, fields)))""")


def accepted_rows(lines: DataFrame, with_fields: bool = False) -> DataFrame:
    """Typed rows of accepted uploads: upload_id, line_no, the 36 raw columns
    under their stored names, then target (NULL when the upload has no Target
    column); extra columns are dropped. With ``with_fields`` the cleaned header
    and the line's fields as written follow, as ``columns`` and ``fields``."""
    rows = _checked_lines(lines).where(F.col("_reason").isNull()).drop("_reason")
    return rows if with_fields else rows.drop("columns", "fields")


def parse(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """accepted_rows, plus (rejected uploads, rejected lines).

    A line is rejected when its field count differs from the header's or a
    value does not parse as its column's type. The parsed lines are stored in
    the work folder, as both rows and rejected lines come from them.
    """
    rejected_uploads = _judged_headers(lines).where(~F.col("accepted")).select(
        "upload_id", F.when(F.size("missing") > 0, F.lit("missing_columns")).otherwise(F.lit("duplicate_names"))
        .alias("reason"), "missing")
    checked = stored(_checked_lines(lines).drop("columns", "fields"), "parsed_lines")
    rows = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejected_lines = checked.where(F.col("_reason").isNotNull()).select(
        "upload_id", "line_no", F.col("_reason").alias("reason"))
    return rows, rejected_uploads, rejected_lines
