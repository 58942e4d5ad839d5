"""What the text operators share: reading documents, row keys, and spans of regular expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.session import fresh_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: The ASCII characters that count as white space: blank, and tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
SPAN = "array<struct<start:int,end:int,value:string,part:string,before:string>>"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written to a new folder under the shared work folder and read from there."""
    path = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, text, row): whole texts, null as empty; ``row`` holds all other columns.

    ``doc_id`` and ``text_key`` together name a row, so that results can be joined back even if an
    id is null or repeated; repeated identical rows share their results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.struct(*(f"`{c}`" for c in docs.columns if c != "text"))
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"), row.alias("row"))


def join_rows(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Joins on (doc_id, text_key), null ids being equal; ``right`` has one row for each key."""
    right = right.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    on = left["doc_id"].eqNullSafe(right["_doc_id"]) & (left["text_key"] == right["_text_key"])
    return left.join(right, on, how).drop("_doc_id", "_text_key")


def hashed_sample(rows: DataFrame, about: int, *columns: str) -> DataFrame:
    """About ``about`` rows, all if there are no more, chosen by a hash of some columns where they are."""
    share = min(1.0, about / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), *columns), F.lit(1 << 40)) < int(share * (1 << 40)))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column], first: Column, depth: int = 3, block: int = 64) -> Column:
    """For each number of an array, ``first`` combined with all numbers before it. The array must not be empty.

    Adding to an array copies it, so only short blocks are built one by one. The blocks' results are combined in
    the same way, which keeps the time in proportion to the array up to ``block ** depth`` numbers.
    """
    def one_by_one(xs: Column) -> Column:
        return F.aggregate(xs, F.array(first), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def cut(xs: Column) -> Column:
        part = lambda i: F.transform(F.sequence(i, F.least(i + block, F.size(xs)) - 1), lambda j: F.get(xs, j))
        return F.transform(F.sequence(F.lit(0), F.size(xs) - 1, F.lit(block)), lambda i: one_by_one(part(i)))

    def joined(parts: Column) -> Column:
        before = running(F.transform(parts, lambda p: F.element_at(p, -1)), combine, first, depth - 1, block)
        return let(before, lambda b: F.flatten(F.transform(parts, lambda p, i: F.transform(
            F.slice(p, 1, F.size(p) - 1), lambda x: combine(F.get(b, i), x)))))

    return one_by_one(numbers) if depth == 1 else let(numbers, lambda xs: let(cut(xs), joined))


def match_spans(text: Column, pattern: str, part: int = 0) -> Column:
    """All leftmost non-overlapping matches as an array of (start, end, value, part, before).

    Positions count code points, the end is exclusive. ``part`` is the named group's text and ``before`` the
    text between the previous match and this one. Spark's functions give the matches and the texts between
    them, whose lengths add up to the positions. The time is in proportion to the text, however many matches it has.
    """
    found = F.struct(F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(part)).alias("parts"))

    def spans(m: Column) -> Column:
        lengths = F.transform(m["values"], lambda v, i: F.char_length(F.get(m["gaps"], i)) + F.char_length(v))

        def span(at: Column, v: Column, i: Column) -> Column:
            start = F.get(at, i) + F.char_length(F.get(m["gaps"], i))
            return F.struct(start.alias("start"), (start + F.char_length(v)).alias("end"), v.alias("value"),
                            F.get(m["parts"], i).alias("part"), F.get(m["gaps"], i).alias("before"))

        return let(running(lengths, lambda a, b: a + b, F.lit(0)), lambda at: F.transform(m["values"], lambda v, i: span(at, v, i)))

    return F.when(text.rlike(pattern), let(found, spans)).otherwise(F.array().cast(SPAN))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal digest of a text's UTF-8 bytes, or of a binary column."""
    return F.sha2(text, 256)
