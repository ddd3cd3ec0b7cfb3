"""Personal data in texts, by formats and by the words that announce it.

Emails, IP addresses, payment cards and phone numbers have formats of their
own. They are also seeds: two words that often stand before them ("member
number") form a lexical pattern, and other identifier-like words in the same
place are likely personal too. So do names that values are assigned to
("token ="), where long hexadecimal keys are the seeds. Patterns and the
identifiers they hold form a graph; confidence passes between its two sides a
few times, so that what one pattern finds can make others trusted. Patterns
that end up trusted add what no format knows, as spans of kind FOUND.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import saved

#: Java patterns. Possessive repeats and the looks behind keep long runs linear; they don't change what matches.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FOUND = "found"
#: Six characters or more, four of them digits.
IDENTIFIER = r"(?<!\S)(?=(?:[^\s0-9]*+[0-9]){4})\S{6,}+"
#: The two words before the one that a match begins in.
TWO_WORDS = r"(?<!\S)(\S++\s++\S++)\s++\S*+$"
#: A value of 12 characters or more, four of them digits, right after an equals sign or colon, and what stands before it.
ASSIGNED = r"(?<![A-Za-z0-9/+_-])(?<=[=:][\x20\x22\x27]{0,2})(?=(?:[A-Za-z/+_-]*+[0-9]){4})[A-Za-z0-9/+_-]{12,}+"
NAME = r"([A-Za-z_-]++\x20?[=:])[\x20\x22\x27]*+$"
#: Keys that are no words or plain numbers.
KEY = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{16,}$"
AT_MOST_255 = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(\.|$)){4}$"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(AT_MOST_255),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def matches(text: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value, before), in code points; before is up to 100 of them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    nothing = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(F.coalesce(part["value"], F.lit("")))
        before = F.right(F.concat(state["tail"], part["before"]), F.lit(100))
        tail = F.right(F.concat(before, F.coalesce(part["value"], F.lit(""))), F.lit(100))
        match = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), tail.alias("tail"), F.when(part["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(match))).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), nothing.alias("found")), add, lambda state: state["found"])
    return F.when(F.col(text).rlike(pattern), found).otherwise(nothing)


def spans_of_kind(text: str, rank: int, kind: str, pattern: str) -> Column:
    """The matches of one format that pass its checks, as (start, rank, end, kind, value, before)."""
    valid = F.filter(matches(text, pattern), lambda match: _valid(kind, match["value"]))
    return F.transform(valid, lambda match: F.struct(
        match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"), F.lit(kind).alias("kind"), match["value"].alias("value"),
        match["before"].alias("before")))


def format_spans(text: str) -> Column:
    """The spans of all FORMATS, sorted."""
    return F.array_sort(F.concat(*(spans_of_kind(text, rank, *found) for rank, found in enumerate(FORMATS.items()))))


def count_spans(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def trusted_patterns(candidates: DataFrame, rounds: int = 4, support: int = 3, trust: float = 0.8) -> DataFrame:
    """The patterns of candidates (pattern, value, seed) whose confidence is at least trust.

    A pattern is as sure as its distinct values are on average, with one doubtful
    value added, and needs support distinct values that are sure by themselves
    or through other patterns. A value is as sure as the best of its patterns;
    seeds are certain.
    """
    edges = saved(candidates.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")))
    frequent = edges.groupBy("pattern").agg(F.count("*").alias("values")).where(F.col("values") >= support).select("pattern")
    edges = saved(edges.join(frequent, "pattern"))

    def patterns(values: DataFrame) -> DataFrame:
        return values.groupBy("pattern").agg(F.when(F.count_if(F.col("sure") >= trust) >= support, F.sum("sure") / (F.count("*") + 1)).otherwise(0.0).alias("trust"))

    def spread(trusts: DataFrame, _: int) -> DataFrame:
        known = edges.join(trusts, "pattern")
        best = known.groupBy("value").agg(F.max(F.greatest("seed", "trust")).alias("sure"))
        return saved(patterns(edges.join(best, "value")))

    trusts = reduce(spread, range(rounds), saved(patterns(edges.withColumn("sure", F.col("seed")))))
    return trusts.where(F.col("trust") >= trust).select("pattern")


def _apart(own: str, others: str) -> Column:
    """The matches in one column that overlap none in another."""
    return F.filter(own, lambda a: ~F.exists(others, lambda b: (b["start"] < a["end"]) & (b["end"] > a["start"])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every row: spans by format, and all spans, as sorted arrays of (start, rank, end, kind).

    Positions count code points, end exclusive. Kinds may overlap each other;
    a span of kind FOUND overlaps none. Null texts count as empty.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "row", "doc_id", format_spans("text").alias("seen"), matches("text", IDENTIFIER).alias("identifiers"), matches("text", ASSIGNED).alias("assigned"))
    rows = saved(rows.withColumn("assigned", _apart("assigned", "seen")).withColumn("identifiers", _apart("identifiers", "seen")).withColumn(
        "identifiers", _apart("identifiers", "assigned")))

    def announced(own: Column | str, context: str, seed: Column) -> DataFrame:
        return rows.select("row", F.explode(own).alias("own")).select(
            "row", "own.start", "own.end", "own.value", seed.alias("seed"),
            F.lower(F.regexp_extract("own.before", context, 1)).alias("pattern")).where("pattern != ''")

    # A number can be a phone and a card at once, but is one seed.
    seeds = announced(F.filter("seen", lambda span, i: (i == 0) | (F.get("seen", i - 1)["end"] <= span["start"])), TWO_WORDS, F.lit(True))
    unseen = announced("identifiers", TWO_WORDS, F.lit(False)).union(announced("assigned", NAME, F.col("own.value").rlike(KEY)))
    found = unseen.join(trusted_patterns(seeds.union(unseen)), "pattern").groupBy("row").agg(F.collect_list(F.struct(
        "start", F.lit(len(FORMATS)).alias("rank"), "end", F.lit(FOUND).alias("kind"))).alias("found"))
    base = F.transform("seen", lambda span: F.struct(*(span[name].alias(name) for name in ("start", "rank", "end", "kind"))))
    return rows.join(found, "row", "left").select("doc_id", base.alias("base"), "found").select("doc_id", "base", F.when(F.col("found").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", "found"))).alias("spans"))


def joined(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def report_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, the number of spans of each format, a digest of those spans, and all spans."""
    return find_personal_data(docs).select("doc_id", *(count_spans("base", kind) for kind in FORMATS), F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
