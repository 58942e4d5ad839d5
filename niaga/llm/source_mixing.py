"""Mixes documents so that each domain gets its share of the tokens, with soft membership.

A document need not belong to one domain. A classifier, fitted to a bounded sample of each domain's
known documents, gives each passage of a text the chances of the domains, and a document's
membership is their average by length. Each document gets a rate: how often the mix should hold it.
The rates are fitted by least squares, so that the tokens that the domains can expect match the
targets: each pass over the documents adds up tokens x rate x membership, and moves the rates
against the remaining error, but never below the lowest rate that is allowed.

A document's rate follows from its membership and the steps so far, a few numbers for each domain.
So the passes keep no state for documents, and a lost executor costs nothing but its part of a pass.
"""

from __future__ import annotations

import sys
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import join_rows, keyed_texts, read_table
from niaga.session import reliable_checkpoint

# Tasks get this module with their functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSAGE = 512  # bytes that are judged together


@dataclass
class DomainModel:
    """Naive Bayes over pairs of neighbouring bytes: log-chances by pair and domain."""

    domains: list[str]
    weights: np.ndarray

    def membership(self, text: str) -> np.ndarray:
        """The domains' chances, averaged over the text's passages by their length; equal for no text."""
        pairs = byte_pairs(text)
        if not len(pairs) or not self.domains:
            return np.full(len(self.domains), 1 / max(len(self.domains), 1))
        starts = np.arange(0, len(pairs), PASSAGE)
        fit = np.add.reduceat(self.weights[pairs], starts, axis=0, dtype=float)
        chance = np.exp(fit - fit.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        return np.diff(np.append(starts, len(pairs))) @ chance / len(pairs)


def byte_pairs(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8).astype(np.int32)
    return data[:-1] * 256 + data[1:]


def fit_domains(docs: DataFrame, column: str, sample_rows: int) -> DomainModel:
    """Fits the classifier to about ``sample_rows`` documents of each domain, all if it has no more, chosen by hash.

    Every domain that has a text of two bytes or more takes part, however rare it is. The texts are
    counted where they are; the driver gets the sums, at most 65,536 for each domain.
    """
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id", "text"), F.lit(1 << 40))
    known = (docs.where(F.col(column).isNotNull() & (F.octet_length("text") > 1))
             .select("text", F.col(column).cast("string").alias("domain"), draw.alias("draw")))
    sizes = reliable_checkpoint(known.groupBy("domain").agg(F.count(F.lit(1)).alias("rows"), F.min("draw").alias("first")))
    # The first draw is always in, so that a domain of nothing but copies is not missed as a whole.
    limit = F.greatest(F.col("first") + 1, F.lit(float(1 << 40)) * sample_rows / F.col("rows"))
    sample = known.join(F.broadcast(sizes), "domain").where(F.col("draw") < limit).select("text", "domain")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, domain in zip(batch["text"].to_pylist(), batch["domain"].to_pylist()):
                found = np.bincount(byte_pairs(text), minlength=1 << 16)
                sums[domain] = sums[domain] + found if domain in sums else found
        for domain, found in sums.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([domain] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])],
                                             ["domain", "pair", "n"])

    rows = (sample.mapInArrow(count, "domain string, pair long, n long").groupBy("domain", "pair").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["domain"].unique())
    counts = np.full((1 << 16, len(names)), 0.5)
    counts[rows["pair"], rows["domain"].map({d: i for i, d in enumerate(names)}).astype(int)] += rows["n"]
    return DomainModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def with_membership(texts: DataFrame, model: DomainModel) -> DataFrame:
    """(doc_id, text_key, tokens, membership): tokens are words, membership follows ``model.domains``."""
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array([len(t.split()) for t in texts], pa.int64()),
                 pa.array([model.membership(t) for t in texts], pa.list_(pa.float64()))],
                ["doc_id", "text_key", "tokens", "membership"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(classify, f"doc_id {kind}, text_key long, tokens long, membership array<double>")


def rates_after(steps: list[np.ndarray], membership: np.ndarray, least: float) -> np.ndarray:
    """The rates of documents after some steps, from a rate of 1; never below ``least``."""
    rates = np.ones(len(membership))
    for step in steps:
        rates = np.maximum(rates + membership @ step, least)
    return rates


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(members: DataFrame, targets: np.ndarray, least: float, max_passes: int = 50, tolerance: float = 1e-3) -> list[np.ndarray]:
    """The steps that bring the domains' expected tokens within ``tolerance`` of the targets, or as near as they get.

    If they are not met after ``max_passes``, a warning tells how much is missing.

    Each step is the gradient in the scale of the curvature of the documents that can still move.
    """
    width, steps = len(targets), []
    for _ in range(max_passes):
        def add_up(batches: Iterator[pa.RecordBatch], steps: tuple = tuple(steps)) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((width + 1, width))
            for batch in batches:
                membership, tokens = as_matrix(batch["membership"], width), batch["tokens"].to_numpy()
                rates = rates_after(steps, membership, least)
                sums[0] += (tokens * rates) @ membership
                free = tokens * ((rates > least) | (not steps))
                sums[1:] += (membership * free[:, None]).T @ membership
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["at", "total"])

        rows = members.mapInArrow(add_up, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
        sums = np.zeros((width + 1) * width)
        for row in rows:
            sums[row["at"]] = row["total"]
        expected, curvature = sums[:width], sums[width:].reshape(width, width)
        missing = targets - expected
        if np.abs(missing).max() <= tolerance * max(targets.sum(), 1):
            break
        steps.append(np.linalg.lstsq(curvature + np.eye(width) * 1e-6 * max(np.trace(curvature), 1), missing, rcond=None)[0])
    else:
        share = np.abs(missing).max() / max(targets.sum(), 1)
        warnings.warn(f"the mix misses its targets by up to {share:.1%} of all tokens after {max_passes} passes", stacklevel=2)
    return steps


def mix_sources(docs: DataFrame, column: str = "lang", weights: dict[str, float] | None = None, flatten: float = 0.7,
                least: float = 1.0, sample_rows: int = 4000) -> DataFrame:
    """(doc_id, text_key, tokens, domain, membership, rate, copies) for each row of documents.

    ``column`` names the domain where it is known; all texts are classified. ``weights`` are the
    domains' target shares; a domain that no text belongs to is an error. Without them they are the present shares to the power ``flatten``, so that
    rare domains gain. The mix is as large as it must be for no domain to shrink. ``least`` is the lowest
    rate: 1 keeps every document and repeats some, 0 also lets documents go. ``copies`` is the rate,
    rounded up or down by a hash of the row so that it is met on average. Null texts count as empty.
    Without any known domain all rates are 1.
    """
    model = fit_domains(docs, column, sample_rows)
    if unknown := sorted(set(weights or ()) - set(model.domains)):
        raise ValueError(f"no text belongs to these domains of the weights: {', '.join(unknown)}")
    members = reliable_checkpoint(with_membership(keyed_texts(docs).drop("row"), model))
    width, steps = len(model.domains), []
    if width:
        present = members.select("tokens", F.posexplode("membership").alias("at", "part")).groupBy("at").agg(F.sum(F.col("tokens") * F.col("part")).alias("n"))
        have = np.zeros(width)
        for row in present.collect():
            have[row["at"]] = row["n"]
        want = np.array([weights.get(d, 0.0) for d in model.domains]) if weights else have**flatten
        if have.sum() and want.sum():
            want = want / want.sum()
            size = max(h / w for h, w in zip(have, want) if w) if least else have.sum()
            steps = fit_rates(members, want * size, least)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = rates_after(steps, as_matrix(batch["membership"], width), least) if width else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates)], [*batch.schema.names, "rate"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema) + ", rate double"
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "text_key"), F.lit(1_000_000)) / 1_000_000
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    return members.mapInArrow(rate, schema).select(
        "doc_id", "text_key", "tokens", F.get(names, F.array_position("membership", F.array_max("membership")).cast("int") - 1).alias("domain"),
        "membership", "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of documents as often as ``mix_sources`` says."""
    rates = mix_sources(docs, **options).select("doc_id", "text_key", "copies").dropDuplicates(["doc_id", "text_key"])
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return join_rows(keyed_texts(docs), rates).where("copies > 0").select("text", "row", times.alias("copy")).select(
        *("text" if c == "text" else f"row.`{c}`" for c in docs.columns))


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its tokens, likeliest language, and how often a mix with flatter language shares holds it."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "tokens", "domain", "membership", "rate", "copies")
