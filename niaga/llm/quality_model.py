"""Decides which documents are good enough, by fixed rules and by boosted trees over text statistics.

The trees are fitted to a bounded sample of labelled documents on the driver; the sample holds some
numbers for each document, never texts. For scoring, all trees are one set of numpy arrays with an
entry for each node, and a batch of documents goes down all trees at once. For chosen statistics the
model is monotonic: more symbols, repeats or shouting can never make a document look better.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import hashed_sample, keyed_texts, read_table
from niaga.session import reliable_checkpoint

# Tasks get this module with their functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_letters",
          "n_marks", "n_distinct_words", "n_lines", "n_digits")
#: What the trees see, and how the chance of being good may change as it grows: -1 only down, 0 either way.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1, "capitals": -1,
            "marks": -1, "distinct": 0, "line_length": 0, "digits": 0}
WINDOW, MIN_WORDS, MAX_REPEAT_PERCENT = 5, 10, 20
SYMBOLS, MARKS = b"#*$%&|<>", b"!?~^=_{}[]\\/@+"
CAPITALS, LETTERS = bytes(range(65, 91)), bytes(range(97, 123))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more, the first time included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def text_counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words, lines = data.split(), data.split(b"\n")
    without = lambda chars: len(data) - len(data.translate(None, chars))
    filled = [line for line in lines if line.strip()]
    capitals = without(CAPITALS)
    return (len(words), len(text) - len(data) + len(b"".join(words)), without(SYMBOLS), len(filled) - len(set(filled)),
            repeated_words(words), capitals, capitals + without(LETTERS), without(MARKS), len(set(words)), len(lines),
            without(b"0123456789"))


def with_counts(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, *COUNTS) of each text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_counts(t.as_py()) for t in batch["text"]], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *map(pa.array, found.T)],
                                             ["doc_id", "text_key", *COUNTS])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, text_key long, " + ", ".join(f"{c} long" for c in COUNTS))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The shares and averages of ``FEATURES``, a row for each document."""
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / chars, c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        c["n_repeat_words"] / words, c["n_capitals"] / np.maximum(c["n_letters"], 1), c["n_marks"] / chars,
        c["n_distinct_words"] / words, words / np.maximum(c["n_lines"], 1), c["n_digits"] / chars])


@dataclass
class Trees:
    """Boosted trees of one depth. Node n's children are 2n + 1 and 2n + 2; one row for each tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each document is good."""
        tree = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(rows), len(self.feature)), int)
        for _ in range(self.depth):
            at = self.feature[tree, node]
            node = 2 * node + 1 + (np.take_along_axis(rows, at, axis=1) > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.value[tree, node].sum(axis=1)))


def fit_trees(rows: np.ndarray, good: np.ndarray, signs: list[int], n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Fits the log-odds step by step, each tree to the last ones' errors (second-order boosting).

    A split on a statistic with a sign is allowed only if its sides' values are in that order, and
    both sides' subtrees are then held on their side of the middle, so the order holds in the whole tree.
    """
    n_nodes = 2 ** (depth + 1) - 1
    feature, threshold = np.zeros((n_trees, n_nodes), int), np.full((n_trees, n_nodes), np.inf)
    value = np.zeros((n_trees, n_nodes))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)]
    start = np.log((good.sum() + 1) / ((1 - good).sum() + 1))
    total = np.full(len(rows), start)
    for t in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = good - chance, chance * (1 - chance)
        node, bounds = np.zeros(len(rows), int), {0: (-np.inf, np.inf)}
        best_value = lambda g, h, low, high: np.clip(g / (h + smooth), low, high)
        for n in range(n_nodes):
            here = node == n
            low, high = bounds[n]
            g, h = slope[here].sum(), curve[here].sum()
            value[t, n] = rate * best_value(g, h, low, high) + (start if t == 0 else 0)
            if 2 * n + 2 >= n_nodes:
                continue
            bounds[2 * n + 1] = bounds[2 * n + 2] = (low, high)
            best = (1e-6, None)
            for f, sign in enumerate(signs):
                size = len(cuts[f]) + 1
                left_g = np.cumsum(np.bincount(binned[f][here], slope[here], size))[:-1]
                left_h = np.cumsum(np.bincount(binned[f][here], curve[here], size))[:-1]
                a, b = best_value(left_g, left_h, low, high), best_value(g - left_g, h - left_h, low, high)
                gain = lambda g, h, v: g * v - (h + smooth) * v * v / 2
                gains = gain(left_g, left_h, a) + gain(g - left_g, h - left_h, b) - gain(g, h, best_value(g, h, low, high))
                gains[sign * (b - a) < 0] = 0
                if len(gains) and gains.max() > best[0]:
                    k = int(gains.argmax())
                    best = (gains[k], (f, k, (a[k] + b[k]) / 2))
            if best[1]:
                f, k, middle = best[1]
                feature[t, n], threshold[t, n] = f, cuts[f][k]
                if signs[f]:
                    below, above = (low, middle), (middle, high)
                    bounds[2 * n + 1], bounds[2 * n + 2] = (below, above) if signs[f] > 0 else (above, below)
                node[here] = 2 * n + 1 + (binned[f][here] > k)
            else:
                node[here] = 2 * n + 1
        total += value[t, node] - (start if t == 0 else 0)
    return Trees(feature, threshold, value, depth)


def labelled_sample(counts: DataFrame, labels: DataFrame, sample_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and quality (1 good, 0 poor) of about ``sample_rows`` labelled documents, by hash of their ids."""
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = hashed_sample(known, sample_rows, "doc_id").join(counts, "doc_id").select("quality", *COUNTS).toPandas()
    return features({c: rows[c].to_numpy() for c in COUNTS}), rows["quality"].to_numpy(float)


def judge_quality(docs: DataFrame, labels: DataFrame, min_chance: float = 0.3, sample_rows: int = 20_000) -> DataFrame:
    """(doc_id, text_key, *COUNTS, chance, base_failed, kept) for each row of documents.

    A document fails the base rules with under 10 words or over 20 % of its words in repeated
    windows. The others are kept if the trees give them at least ``min_chance`` of being good. Null
    texts count as empty. Without labels of both kinds the base rules decide alone and ``chance`` is 1.
    """
    counts = reliable_checkpoint(with_counts(keyed_texts(docs).drop("row")))
    rows, good = labelled_sample(counts, labels, sample_rows)
    trees = fit_trees(rows, good, list(FEATURES.values())) if 0 < good.sum() < len(good) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = features({c: batch[c].to_numpy() for c in COUNTS})
            chance = trees.score(of) if trees else np.ones(len(of))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "chance"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema) + ", chance double"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (counts.mapInArrow(score, schema).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("chance") >= min_chance)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts that the base rules use, their verdict, and whether it is kept."""
    return judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chance")
