"""Near-duplicates by SimHash, searched with a hierarchical index in Gray-code order.

Documents with few differing fingerprint bits belong together. Two fingerprints within
``max_bits`` bits agree in at least two of ``max_bits + 2`` blocks of bits, so the distinct
fingerprints are grouped by each two blocks' values, and each group is searched by itself. There they
are sorted by Gray rank, which puts those with few differing bits side by side, and cut into
leaves; a node keeps the bits that all of its fingerprints share. The differences in two nodes'
shared bits are a lower bound for all of their pairs, which prunes most pairs of nodes at once.
Groups that are too large for one task are cut into parts, and each pair of parts is searched.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import keyed_texts, read_table
from niaga.llm.components import connected_components
from niaga.session import reliable_checkpoint

# Tasks get this module with their functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF, FANOUT, SLICE = 16, 8, 4096
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is in over half of their hashes."""
    from xxhash import xxh64_intdigest

    words = text.encode().translate(bytes.maketrans(UPPER, LOWER)).split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())),
                         np.uint64, len(starts))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(texts: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_key, print): 64-bit fingerprints as signed longs."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(found.view(np.int64))],
                                             ["doc_id", "text_key", "print"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(prints, f"doc_id {kind}, text_key long, print long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each code word in the reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def shared_bits(first: np.ndarray, prints: np.ndarray, masks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """(pattern, mask) of each run of nodes that starts at ``first``: the bits that are alike throughout."""
    ones, any_one = np.bitwise_and.reduceat(prints, first), np.bitwise_or.reduceat(prints, first)
    mask = ~(ones ^ any_one)
    return ones, mask if masks is None else mask & np.bitwise_and.reduceat(masks, first)


def cut(groups: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of runs of at most ``size`` neighbours of one group, and their lengths."""
    at = np.arange(len(groups))
    new = np.concatenate(([True], groups[1:] != groups[:-1]))
    begin = np.maximum.accumulate(np.where(new, at, 0))
    first = np.flatnonzero((at - begin) % size == 0)
    return first, np.diff(np.append(first, len(groups)))


def pairs_within(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i <= j of one group; ``groups`` is sorted."""
    first, sizes = cut(groups, len(groups) + 1)
    left = np.repeat(first + sizes, sizes) - np.arange(len(groups))
    i = np.repeat(np.arange(len(groups)), left)
    return i, i + np.arange(len(i)) - np.repeat(np.cumsum(left) - left, left)


def children(i: np.ndarray, j: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of children of each pair of nodes, each pair once."""
    n = sizes[i] * sizes[j]
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    width = np.repeat(sizes[j], n)
    a, b = np.repeat(first[i], n) + at // width, np.repeat(first[j], n) + at % width
    once = a <= b
    return a[once], b[once]


def near_pairs(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of one cell within ``max_bits``; the input is sorted by cell and Gray rank."""
    leaf, leaf_sizes = cut(cells, LEAF)
    top, top_sizes = cut(cells[leaf], FANOUT)
    pattern, mask = shared_bits(leaf, prints, None)
    top_pattern, top_mask = shared_bits(top, pattern, mask)

    def near(i, j, patterns, masks):
        apart = np.bitwise_count((patterns[i] ^ patterns[j]) & masks[i] & masks[j])
        return i[apart <= max_bits], j[apart <= max_bits]

    i, j = near(*pairs_within(cells[leaf][top]), top_pattern, top_mask)
    for k in range(0, len(i), SLICE):
        a, b = near(*children(i[k:k + SLICE], j[k:k + SLICE], top, top_sizes), pattern, mask)
        for m in range(0, len(a), SLICE):
            x, y = children(a[m:m + SLICE], b[m:m + SLICE], leaf, leaf_sizes)
            hit = (x < y) & (np.bitwise_count(prints[x] ^ prints[y]) <= max_bits)
            yield x[hit], y[hit]


def spanning_links(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the pairs connect: from each linked item to its component's first."""
    root = np.arange(n)
    for x, y in pairs:
        while True:
            a, b = root[x], root[y]
            if (a == b).all():
                break
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def block_masks(max_bits: int) -> list[int]:
    """Masks, as signed longs, of each pair of the ``max_bits + 2`` blocks that 64 bits are cut into."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return np.array([x | y for x, y in combinations(blocks, 2)], np.uint64).view(np.int64).tolist()


def link_cells(prints: DataFrame, max_bits: int, part_rows: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all that lie within ``max_bits``."""
    keyed = prints.select("print", F.posexplode(F.array(*(
        F.col("print").bitwiseAND(F.lit(m)) for m in block_masks(max_bits)))).alias("table", "value"))
    # A group over part_rows is dealt into parts; a cell is a pair of parts, so each pair of fingerprints meets.
    sizes = (keyed.groupBy("table", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("table", "value", F.ceil(F.col("n") / part_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    cells = (keyed.join(sizes, ["table", "value"]).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("table", "value", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "print"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in _with_end(batches):
            if batch is not None:
                held = [np.concatenate((h, batch[c].to_numpy())) for h, c in zip(held, ("cell", "print"))]
                # The last cell may go on in the next batch.
                full = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
            else:
                full = len(held[0])
            if not full:
                continue
            (cell, found), held = [h[:full] for h in held], [h[full:] for h in held]
            found = found.view(np.uint64)
            order = np.lexsort((gray_rank(found), cell))
            cell, found = cell[order], found[order]
            a, b = spanning_links(full, near_pairs(cell, found, max_bits))
            yield pa.RecordBatch.from_arrays([pa.array(found[a].view(np.int64)), pa.array(found[b].view(np.int64))], ["a", "b"])

    return (cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long"))


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, part_rows: int = 512) -> DataFrame:
    """(doc_id, text_key, print, component, component_id) for each row of documents.

    ``component`` is a fingerprint of the group that no other group has, so it tells groups apart
    even if ids are null or repeated. ``component_id`` is the least doc_id that links of at most ``max_bits`` differing bits reach.
    Texts with fewer words than a shingle hash all their words; those with none, nulls included,
    have fingerprint zero and are linked like any other. Rows with a null id take part, but a
    component is named after a null only if it has no other id.
    """
    prints = reliable_checkpoint(with_fingerprints(keyed_texts(docs).drop("row"), shingle))
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_cells(classes.select("print"), max_bits, part_rows))
    named = classes.join(groups.withColumnRenamed("node", "print"), "print")
    least = named.groupBy("component").agg(F.min("first_id").alias("least_id"))
    joined = named.join(least, "component").select("print", "component", "least_id")
    ids = classes.join(joined, "print", "left").select(
        "print", F.coalesce("component", "print").alias("component"), F.coalesce("least_id", "first_id").alias("component_id"))
    # As a table of its own, so that the join can split the rows of a very common fingerprint.
    return prints.join(reliable_checkpoint(ids), "print").select("doc_id", "text_key", "print", "component", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint and the least id of its group of near-duplicates."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
