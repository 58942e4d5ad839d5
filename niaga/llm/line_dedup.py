"""Drops lines that repeat across documents, with levelled sorted runs of line hashes.

Documents come in batches, those with the largest ids first. The runs hold the lines of all batches so
far: a line that they know has a copy in a document with a larger id, so it goes. Each batch is anti-joined
with the runs; what is left is new, stays in the batch's largest id, and is added as a run of its own: a
Parquet folder, sorted by hash. When a level has ``fanout`` runs they are merged into one run of the next
level, so a batch meets few runs however many came before it.

Only lines that enough documents have take part. They are counted before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import BLANKS, join_rows, keyed_texts, read_table, sha256, stored
from niaga.session import fresh_folder, reliable_checkpoint

HASHES = ["hash_1", "hash_2"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, LOWER))


class LineRuns:
    """The stored runs, by level. No line is in two of them. All files lie in a new folder under the shared work folder."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.root = fresh_folder(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> str:
        self.written += 1
        path = f"{self.root}/level-{level}-run-{self.written}"
        run.sortWithinPartitions(*HASHES).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        return path

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds the lines of a batch that no run has, and returns them: (hash_1, hash_2, keeper), their largest doc_id."""
        new = lines
        for path in (p for level in self.levels for p in level):
            new = new.join(self.spark.read.parquet(path), HASHES, "left_anti")
        path = self._write(new.groupBy(*HASHES).agg(F.max("doc_id").alias("keeper")), 0)
        added, level = self.spark.read.parquet(path), 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self.spark.read.parquet(*full).repartition(*HASHES), level + 1)
            level += 1
        return added


def common_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The hashes of the lines that at least ``min_docs`` documents have."""
    counts = lines.select("doc_id", *HASHES).distinct().groupBy(*HASHES).agg(F.count(F.lit(1)).alias("n_docs"))
    # As a table of its own, so that the join with it can split the rows of a very common line.
    return reliable_checkpoint(counts.where(F.col("n_docs") >= min_docs).drop("n_docs"))


def dedupe_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """(doc_id, text_key, text, row, kept_text, n_lines, n_dropped) for each row of documents.

    Lines of at least ``min_chars`` characters that at least ``min_docs`` documents have stay only
    in the document with the largest id; there they all stay. A null or empty text is one empty
    line. Rows with a null id count as one document that is smaller than any other. A text whose
    lines all go becomes empty; its row stays. An empty table gives an empty result. A task holds whole texts
    and all lines of each, which takes several times the size of the longest.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    lines = (texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars)
             .select("doc_id", "text_key", "at", F.xxhash64("key").alias("hash_1"), F.xxhash64(F.lit("line"), "key").alias("hash_2")))
    lines = stored(lines, "line-hashes")
    # Batches are ranges of ids of about equal size, the largest ids first. A document's lines are in one batch.
    edges = lines.agg(F.percentile_approx("doc_id", [b / batches for b in range(1, batches)])).first()[0] or []
    later = [F.coalesce(F.col("doc_id") <= edge, F.lit(True)).cast("int") for edge in edges]
    common = stored(lines.join(common_lines(lines, min_docs), HASHES).withColumn("batch", reduce(Column.__add__, later, F.lit(0))), "common-lines")
    runs, drops = LineRuns(spark), []
    for batch in range(len(edges) + 1):
        own = common.where(F.col("batch") == batch)
        new = own.join(runs.add(own).withColumn("new", F.lit(True)), HASHES, "left")
        drops.append(new.where(F.col("new").isNull() | ~F.col("doc_id").eqNullSafe(F.col("keeper"))))
    drops = reduce(DataFrame.unionByName, drops).groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("at")).alias("drops"))
    joined = join_rows(texts, drops).withColumn("lines", F.split("text", "\n"))
    # The kept lines are the slices between the dropped ones.
    ends = F.concat(F.col("drops"), F.array(F.size("lines")))
    previous = lambda i: F.when(i == 0, F.lit(-1)).otherwise(F.get(ends, i - 1))
    kept = F.flatten(F.transform(ends, lambda end, i: F.slice(
        F.col("lines"), previous(i) + 2, end - previous(i) - 1)))
    return joined.select(
        "doc_id", "text_key", "text", "row",
        F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them repeat elsewhere, and the digest of what stays."""
    return dedupe_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha256(F.col("kept_text")).alias("kept_sha256"))
