"""Draws the documents that look most like a target corpus, by the words and word runs they share with it.

Every run of one to three words falls into one of a fixed number of buckets. A bucket's gain tells how
much more common it is in the target than in the corpus, and a document's weight is the sum of its runs'
gains. Random noise on the weights makes the draw a sample in proportion to them, without replacement.

Tasks intern the word runs of a batch of text in a hash table of NumPy arrays, so that each distinct run
is assigned to its bucket once; the occurrences keep the number of their slot and gather gains by it.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import read_table, stored

# Tasks get this module with their functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; this maps the rest to blanks.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
LONGEST_RUN = 3
#: Words in a batch, and so in a task's table at a time. Longer texts are cut, each part with the words before it.
BATCH_WORDS = 20_000


@dataclass
class WordRuns:
    """The runs of one to three words in some texts: their bytes, and the text that each is in."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[tuple[int, list[bytes], int]]) -> WordRuns:
        """Texts are (number, words, how many of the first words belong to the part before)."""
        counts = np.array([len(words) for _, words, _ in texts])
        data = np.frombuffer(b" ".join(b" ".join(words) for _, words, _ in texts), np.uint8)
        blanks = np.flatnonzero(data == 32)
        begins, ends = np.concatenate(([0], blanks + 1)), np.concatenate((blanks, [len(data)]))
        part = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
        number, before = np.array([n for n, *_ in texts]), np.array([b for *_, b in texts])
        runs = []
        for n in range(1, min(LONGEST_RUN, len(part)) + 1):
            first = np.flatnonzero(part[:len(part) - n + 1] == part[n - 1:])
            first = first[place[first] + n > before[part[first]]]
            runs.append((begins[first], ends[first + n - 1], number[part[first]]))
        return cls(data, *map(np.concatenate, zip(*runs)))

    def bytes_of(self, at: np.ndarray) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[a:b] for a, b in zip(self.start[at].tolist(), self.end[at].tolist()))


def words_from(data: np.ndarray, kind: type) -> np.ndarray:
    """The whole number that starts at each byte; zeros follow the last one."""
    width = np.dtype(kind).itemsize
    return np.ndarray(len(data), kind, np.concatenate((data, np.zeros(width, np.uint8))), strides=(1,))


def run_keys(runs: WordRuns) -> np.ndarray:
    """The XXH64 hash of each run (seed 0), taken for all runs together."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161,
                                                 9650029242287828579, 2870177450012600261))
    turn = lambda x, bits: (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))
    order = np.argsort(np.minimum(runs.end - runs.start, 32).astype(np.uint8), kind="stable")
    start, size = runs.start[order], (runs.end - runs.start)[order]
    # From 32 bytes on the hash starts otherwise; such runs are rare enough to go one by one.
    short = np.searchsorted(size, 32)
    order, long_ = order[:short], order[short:]
    start, size = start[:short], size[:short]
    h, eights, fours = p5 + size.astype(np.uint64), words_from(runs.data, np.uint64), words_from(runs.data, np.uint32)
    for lane in range(0, 24, 8):
        k = np.searchsorted(size, lane + 8)
        h[k:] = turn(h[k:] ^ turn(eights[start[k:] + lane] * p2, 31) * p1, 27) * p1 + p4
    at = size & ~7
    k = np.flatnonzero(size & 4)
    h[k] = turn(h[k] ^ fours[start[k] + at[k]] * p1, 23) * p2 + p3
    at = size & ~3
    for byte in range(3):
        k = np.flatnonzero((size & 3) > byte)
        h[k] = turn(h[k] ^ runs.data[start[k] + at[k] + byte] * p5, 11) * p1
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    keys = np.empty(len(runs.start), np.uint64)
    keys[order] = h ^ (h >> np.uint64(32))
    keys[long_] = [xxhash.xxh64_intdigest(run) for run in runs.bytes_of(long_)]
    return keys


def equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from ``a`` and from ``b`` are equal, for each pair."""
    eights, same, left, at = words_from(data, np.uint64), np.ones(len(a), bool), np.arange(len(a)), 0
    while len(left):
        differ = eights[a[left] + at] ^ eights[b[left] + at]
        unused = np.maximum(at + 8 - size[left], 0).astype(np.uint64) * np.uint64(8)
        same[left] &= (differ << unused) == 0
        at += 8
        left = left[same[left] & (size[left] > at)]
    return same


class RunTable:
    """An open-addressed table of the distinct runs of a batch.

    A run starts at the slot that its key names and moves on while that slot holds another run: one with
    another key, or with the same key and other bytes. All runs of the batch take each step together.
    """

    def __init__(self, runs: WordRuns, buckets: int, hash_of=run_keys):
        size = runs.end - runs.start
        keys = hash_of(runs)
        mask = (1 << (2 * len(size)).bit_length()) - 1
        holder = np.full(mask + 1, -1)
        #: For each run, the number of its slot.
        self.slot = (keys & np.uint64(mask)).astype(np.int64)
        left = np.arange(len(size))
        while len(left):
            at = self.slot[left]
            free = holder[at] < 0
            holder[at[free]] = left[free]
            held = holder[at]
            found = (keys[held] == keys[left]) & (size[held] == size[left])
            check = np.flatnonzero(found & (held != left))
            found[check] = equal_bytes(runs.data, runs.start[held[check]], runs.start[left[check]], size[left[check]])
            left = left[~found]
            self.slot[left] = (self.slot[left] + 1) & mask
        self.count = np.bincount(self.slot, minlength=mask + 1)
        used = np.flatnonzero(self.count)
        self.bucket = np.zeros(mask + 1, np.int64)
        self.bucket[used] = np.array([zlib.crc32(run) for run in runs.bytes_of(holder[used])], np.int64) % buckets


def word_batches(texts: pa.Array) -> Iterator[list[tuple[int, list[bytes], int]]]:
    """The words of all texts in batches of about ``BATCH_WORDS``, as ``WordRuns.of`` takes them."""
    held, n_held = [], 0
    for number, text in enumerate(texts):
        words = (text.as_py() or "").encode().translate(WORD_BYTES).split()
        for at in range(0, len(words), BATCH_WORDS):
            before = min(at, LONGEST_RUN - 1)
            held.append((number, words[at - before:at + BATCH_WORDS], before))
            n_held += len(held[-1][1])
            if n_held >= BATCH_WORDS:
                yield held
                held, n_held = [], 0
    if held:
        yield held


def run_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in word_batches(batch["text"]):
                table = RunTable(WordRuns.of(texts), buckets)
                total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more common each bucket is in the target, with one run added to every bucket."""
    s, t, n = corpus.sum(), target.sum(), len(corpus)
    return np.array([math.floor(1000 * math.log(int((b + 1) * (s + n)) / int((a + 1) * (t + n)))) for a, b in zip(corpus.astype(object), target.astype(object))])


def weigh_documents(docs: DataFrame, gains: np.ndarray, columns: list[str]) -> DataFrame:
    """(document, n_words, n_features, weight): the named columns of each row, and the sum of its word runs' gains."""
    rows = docs.select(F.struct(*(f"`{c}`" for c in columns)).alias("document"), "text")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for texts in word_batches(batch["text"]):
                runs = WordRuns.of(texts)
                table = RunTable(runs, len(gains))
                # Whole numbers below 2**53, so their sums as doubles are exact.
                weight += np.bincount(runs.text, gains[table.bucket][table.slot], batch.num_rows).astype(np.int64)
                features += np.bincount(runs.text, minlength=batch.num_rows)
                for number, part, before in texts:
                    words[number] += len(part) - before
            yield pa.RecordBatch.from_arrays([batch["document"], *map(pa.array, (words, features, weight))],
                                             ["document", "n_words", "n_features", "weight"])

    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"document {kind}, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(F.lit(-1000) * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(float(1 << 32)))))


def with_ranks(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Adds ``rank``, the place of each row in the whole order, without a task that holds all rows.

    Tasks sort ranges of the rows; a row's rank is its place in its range after all rows of the ranges before.
    """
    place = F.monotonically_increasing_id()
    placed = stored(rows.orderBy(*order).withColumns({"_range": F.shiftright(place, 33), "_at": place.bitwiseAND((1 << 33) - 1)}), "ranked")
    sizes = {r["_range"]: r["count"] for r in placed.groupBy("_range").count().collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    offsets = rows.sparkSession.createDataFrame(list(before.items()), "_range long, _before long")
    return placed.join(offsets, "_range").withColumn("rank", F.col("_before") + F.col("_at") + 1).drop("_range", "_at", "_before")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000,
                     seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """(document, n_words, n_features, weight, score, rank): one row for each row of documents.

    ``rank`` numbers the ``percent`` of the documents with at least ``min_words`` words that are drawn, best
    first; for all others it is null. Ties go to the smaller id, and rows without an id come last. A null text has no words and
    weighs 0. ``document`` has the input's ``columns``, by default all. ``target`` needs a column ``text``.
    """
    gains = bucket_gains(run_counts(docs, buckets), run_counts(target, buckets))
    weighed = weigh_documents(docs, gains, columns or docs.columns)
    doc_id = F.col("document.doc_id")
    scored = stored(weighed.select("*", (F.col("weight") + noise(doc_id, seed)).alias("score"), F.monotonically_increasing_id().alias("row")), "scored")
    enough = F.col("n_words") >= min_words
    n_drawn = scored.where(enough).count() * percent // 100
    ranked = with_ranks(scored.where(enough), [F.desc("score"), doc_id.asc_nulls_last(), F.asc("row")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))).drop("row")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its word runs, their weight, its score, and its rank if it is drawn."""
    drawn = draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), columns=["doc_id"])
    return drawn.select("document.doc_id", "n_features", "weight", "score", "rank")
