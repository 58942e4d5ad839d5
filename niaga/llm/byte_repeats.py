"""Removes passages that occurred before, byte by byte, with a suffix order built in blocks.

A suffix order puts equal passages side by side, but one over all suffixes is many times the size
of the text. Only suffixes that share ``length`` bytes matter here, so it is built as follows:

1. Texts are packed into chunks. The strings that start at the offsets of a difference cover are
   compared over all chunks. For any two offsets the cover has a common shift below its period, so
   two equal passages always have a pair of equal sample strings at the same place in them.
2. Only suffixes close before a repeated sample can have long ties. They are dealt to suffix
   buckets, and one bucket at a time is sorted; in it, the first suffix of each ``length`` bytes
   stays and the later ones are repeats.

Fingerprints stand for the bytes, as it matters which strings are equal, not which is smaller. Those
that decide have two independent numbers, of which 80 bits are compared. A
chunk sends each fingerprint once and gets back one bit for each, in the same order. So neither
positions nor texts travel, and a passage that is in every document costs one entry for each chunk.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import keyed_texts, read_table, sha256
from niaga.session import fresh_folder, reliable_checkpoint

# Tasks get this module with their functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A difference cover of period 57: every shift from 0 to 56 is the difference of two members.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)
#: What travels of a fingerprint: how far its first number is from the one before it, 16 bits of its
#: second number, and the document that has it, by its place in the chunk.
ENTRY = np.dtype([("step", "<u8"), ("second", "<u2"), ("owner", "<u4")])
#: Lowest bits that are left out of a sample's number. Samples only propose, so 52 bits do; suffixes decide.
SAMPLE_SHIFT = 12
#: An odd factor for each number of a fingerprint.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: About how much text a partition holds.
PARTITION_BYTES = 64 << 20
FIRST_ID = -(1 << 63)


def fingerprints(data: np.ndarray, at: np.ndarray, length: int, numbers: int) -> np.ndarray:
    """``numbers`` 64-bit fingerprints, one a row, of the ``length`` (8 or more) bytes from each offset."""
    eights = np.lib.stride_tricks.as_strided(data, (max(len(data) - 7, 0), 8), (1, 1))
    out = np.full((numbers, len(at)), length, np.uint64)
    for step in [*range(0, length - 8, 8), length - 8]:
        read = eights[at + step].view(np.uint64).ravel()
        for row, factor in zip(out, FACTORS):
            row ^= read
            row *= np.uint64(factor)
            row ^= row >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def pack_entries(numbers: np.ndarray, seconds: np.ndarray | int, owners: np.ndarray | int) -> bytes:
    """Sorted numbers with what belongs to them, compressed byte column by byte column.

    Steps between sorted numbers are small, so their high bytes are all zero and take no room.
    """
    entries = np.empty(len(numbers), ENTRY)
    entries["step"], entries["second"], entries["owner"] = np.diff(numbers, prepend=np.uint64(0)), seconds, owners
    return pa.compress(entries.view(np.uint8).reshape(-1, ENTRY.itemsize).T.tobytes(), "zstd", asbytes=True)


def unpack_entries(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``pack_entries`` got, for ``size`` entries."""
    columns = np.frombuffer(pa.decompress(packed, size * ENTRY.itemsize, "zstd"), np.uint8).reshape(ENTRY.itemsize, size)
    entries = np.ascontiguousarray(columns.T).view(ENTRY).ravel()
    return np.cumsum(entries["step"], dtype=np.uint64), entries["second"], entries["owner"]


@dataclass
class Chunk:
    """Some documents' bytes, one after another by id. ``copies`` marks those with an equal text before them."""

    data: np.ndarray
    ends: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, row: int) -> Chunk:
        ends = batch["ends"][row].values.to_numpy()
        copies = np.zeros(len(ends), bool)
        copies[np.array(batch["copies"][row].as_py() or [], np.int64)] = True
        return cls(np.frombuffer(batch["data"][row].as_buffer() or b"", np.uint8), ends, copies)

    @property
    def begins(self) -> np.ndarray:
        return np.concatenate(([0], self.ends[:-1]))

    def with_room(self, length: int) -> np.ndarray:
        """For each byte, whether ``length`` bytes of its document are left; false in copies."""
        left = np.repeat(self.ends, self.ends - self.begins) - np.arange(len(self.data))
        return (left >= length) & ~np.repeat(self.copies, self.ends - self.begins)

    def samples(self, length: int) -> np.ndarray:
        """The cover's offsets, counted from the start of each document."""
        in_cover = np.zeros(PERIOD, bool)
        in_cover[list(COVER)] = True
        local = np.arange(len(self.data)) - np.repeat(self.begins, self.ends - self.begins)
        return np.flatnonzero(in_cover[local % PERIOD] & self.with_room(length))

    def suffixes(self, length: int, repeated: np.ndarray) -> np.ndarray:
        """The offsets with room for ``length`` bytes that have a repeated sample within a period."""
        change = np.bincount(np.maximum(repeated - PERIOD + 1, 0), minlength=len(self.data) + 1)
        change -= np.bincount(repeated + 1, minlength=len(self.data) + 1)
        return np.flatnonzero((np.cumsum(change[:-1]) > 0) & self.with_room(length))


@dataclass
class Distinct:
    """The distinct fingerprints at some offsets, sorted; ``first`` is where each occurs first."""

    values: np.ndarray
    first: np.ndarray
    place: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, chunk: Chunk, at: np.ndarray, length: int, numbers: int) -> Distinct:
        prints = fingerprints(chunk.data, at, length, numbers)
        order = np.argsort(prints[0], kind="stable")
        changes = np.diff(prints[:, order]) != 0
        if (changes.any(0) != changes[0]).any():  # different strings share the first number
            order = np.lexsort(prints[::-1])
            changes = np.diff(prints[:, order]) != 0
        new = np.concatenate((np.ones(min(len(at), 1), bool), changes.any(0)))
        place = np.empty(len(at), np.int64)
        place[order] = np.cumsum(new) - 1
        return cls(prints[:, order[new]], order[new], place, np.diff(np.flatnonzero(np.append(new, True))))


def read_bits(replies: pa.Scalar) -> np.ndarray:
    """A chunk's replies for all its distinct fingerprints, in their order."""
    parts = [np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["size"]) for r in replies.as_py() or []]
    return np.concatenate(parts).astype(bool) if parts else np.empty(0, bool)


def write_chunks(texts: DataFrame, chunk_bytes: int, partitions: int) -> DataFrame:
    """Packs texts into stored files, bucketed by chunk so that replies reach them without moving them."""
    schema = pa.schema([("data", pa.binary()), ("ends", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())),
                        ("text_keys", pa.list_(pa.int64()))])

    def packed(held: list[tuple]) -> pa.RecordBatch:
        held.sort(key=lambda r: (FIRST_ID if r[0] is None else r[0], r[1]))
        row = {"data": b"".join(r[2] for r in held), "ends": np.cumsum([len(r[2]) for r in held]),
               "doc_ids": [r[0] for r in held], "text_keys": [r[1] for r in held]}
        return pa.RecordBatch.from_pylist([row], schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, key, text in zip(*(batch[c] for c in ("doc_id", "text_key", "text"))):
                held.append((doc_id.as_py(), key.as_py(), text.as_buffer().to_pybytes()))
                size += len(held[-1][2])
                if size >= chunk_bytes:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    spark, name = texts.sparkSession, f"text_chunks_{uuid.uuid4().hex}"
    (texts.withColumn("doc_id", F.col("doc_id").cast("long"))
     .mapInArrow(pack, "data binary, ends array<long>, doc_ids array<long>, text_keys array<long>")
     .withColumn("chunk", F.monotonically_increasing_id())
     .write.bucketBy(partitions, "chunk").option("compression", "zstd").option("path", fresh_folder(spark, "text-chunks"))
     .format("parquet").saveAsTable(name))
    chunks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # Only the catalog's entry goes; the files have a path of their own.
    return chunks


def copies_by_chunk(chunks: DataFrame) -> DataFrame:
    """(chunk, copies): which of a chunk's documents have a text that a document with a smaller id has."""
    docs = chunks.select("chunk", "ends", F.posexplode(F.arrays_zip("doc_ids", "text_keys")).alias("at", "d"))
    size = F.get("ends", F.col("at")) - F.coalesce(F.get("ends", F.col("at") - 1), F.lit(0))
    docs = docs.select("chunk", "at", F.coalesce("d.doc_ids", F.lit(FIRST_ID)).alias("id"),
                       F.col("d.text_keys").alias("key"), size.alias("size"))
    first = docs.groupBy("key", "size").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # As a table of its own, so that the join can split the rows of a very common text.
    return (docs.join(reliable_checkpoint(first), ["key", "size"]).where("id > first_id").groupBy("chunk")
            .agg(F.collect_list("at").alias("copies")))


def ask(chunks: DataFrame, distinct: Callable, buckets: int, partitions: int, earlier: bool) -> DataFrame:
    """(chunk, replies): a bit for each distinct fingerprint of a chunk, by bucket.

    ``distinct(batch, row)`` gives a chunk and its fingerprints with their offsets. With ``earlier``
    the bit says that a document with a smaller id has the fingerprint, else that another chunk has a
    number like its first one. Buckets are ranges of first numbers.
    """
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, at, found = distinct(batch, row)
                ids = np.array([FIRST_ID if i is None else i for i in batch["doc_ids"][row].as_py()], np.int64)
                owner = np.searchsorted(chunk.ends, at[found.first], side="right") if earlier else None
                cuts = np.concatenate(([0], np.searchsorted(found.values[0], edges), [len(found.first)]))
                rows = []
                for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if i == j:
                        continue
                    if earlier:
                        docs, of = np.unique(owner[i:j], return_inverse=True)
                        packed = pack_entries(found.values[0, i:j], found.values[1, i:j].astype(np.uint16), of)
                    else:
                        docs, packed = np.empty(0, int), pack_entries(found.values[0, i:j] >> np.uint64(SAMPLE_SHIFT), 0, 0)
                    rows.append({"chunk": batch["chunk"][row].as_py(), "bucket": b, "size": j - i, "entries": packed,
                                 "docs": ids[docs]})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, sent_schema)

    sent_schema = pa.schema([("chunk", pa.int64()), ("bucket", pa.int32()), ("size", pa.int32()), ("entries", pa.binary()),
                             ("docs", pa.list_(pa.int64()))])

    def answer(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("chunk")
        sizes = table["size"].to_numpy()
        parts = [unpack_entries(e.as_buffer(), n) for e, n in zip(table["entries"], sizes)]
        values = np.concatenate([p[0] for p in parts])
        order = np.argsort(values, kind="stable")
        same = np.diff(values[order]) == 0
        tied = order[np.append(same, False) | np.append(False, same)]
        if earlier:
            second = np.concatenate([p[1] for p in parts])[tied]
            ids = np.concatenate([d.values.to_numpy()[p[2]] for d, p in zip(table["docs"], parts)])[tied]
            order = np.lexsort((ids, second, values[tied]))
            tied, second = tied[order], second[order]
            tied = tied[1:][(np.diff(values[tied]) == 0) & (second[1:] == second[:-1])]
        repeat = np.zeros(len(values), bool)
        repeat[tied] = True
        bits = [np.packbits(r).tobytes() for r in np.split(repeat, np.cumsum(sizes)[:-1])]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "size": table["size"], "bits": pa.array(bits, pa.binary())})

    replies = (chunks.mapInArrow(send, "chunk long, bucket int, size int, entries binary, docs array<long>")
               .repartition(partitions, "bucket").groupBy("bucket").applyInArrow(answer, "chunk long, bucket int, size int, bits binary"))
    return replies.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("bucket", "size", "bits"))).alias("replies"))


def remove_repeats(docs: DataFrame, length: int = 100, chunk_bytes: int = 4 << 20, bucket_bytes: int = 8 << 20) -> DataFrame:
    """(doc_id, text_key, kept, n_bytes, n_removed, n_spans) for each row of documents.

    A byte goes if it lies in a string of ``length`` bytes (64 or more) that also starts earlier: in a
    document with a smaller id, or before it in the same one. ``kept`` is binary, as a cut can fall
    within a character. Null texts count as empty. Ids must be whole numbers; a null id comes before
    all others, and of rows that share an id any may count as the first. A task holds one chunk of
    about ``chunk_bytes`` of text and its longest document, or one bucket with the fingerprints of
    ``bucket_bytes`` of text. For hundreds of terabytes raise both, as chunks times buckets rows travel.
    """
    spark, sample = docs.sparkSession, length - PERIOD + 1
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // PARTITION_BYTES))
    buckets = max(partitions, -(-text_bytes // bucket_bytes))
    chunks = write_chunks(keyed_texts(docs).drop("row"), chunk_bytes, partitions)

    def sampled(batch: pa.RecordBatch, row: int) -> tuple[Chunk, np.ndarray, Distinct]:
        chunk = Chunk.of(batch, row)
        at = chunk.samples(sample)
        return chunk, at, Distinct.of(chunk, at, sample, 1)

    def tied(batch: pa.RecordBatch, row: int) -> tuple[Chunk, np.ndarray, Distinct]:
        chunk, at, found = sampled(batch, row)
        repeated = at[(read_bits(batch["sample_replies"][row]) | (found.count > 1))[found.place]]
        at = chunk.suffixes(length, repeated)
        return chunk, at, Distinct.of(chunk, at, length, 2)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, at, found = tied(batch, row)
                later = read_bits(batch["replies"][row])[found.place]
                later |= found.first[found.place] != np.arange(len(at))
                change = np.bincount(at[later], minlength=len(chunk.data) + 1)
                change -= np.bincount(at[later] + length, minlength=len(chunk.data) + 1)
                gone = (np.cumsum(change[:-1]) > 0) | (np.repeat(chunk.copies & (chunk.ends - chunk.begins >= length), chunk.ends - chunk.begins))
                rows = []
                for a, b, doc_id, key in zip(chunk.begins, chunk.ends, batch["doc_ids"][row].as_py(), batch["text_keys"][row].as_py()):
                    cut = gone[a:b]
                    spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
                    rows.append((doc_id, key, chunk.data[a:b][~cut].tobytes(), int(b - a), int(cut.sum()), spans))
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "text_key", "kept", "n_bytes", "n_removed", "n_spans"])

    chunks = chunks.join(reliable_checkpoint(copies_by_chunk(chunks)), "chunk", "left")
    samples = reliable_checkpoint(ask(chunks, sampled, buckets, partitions, earlier=False))
    chunks = chunks.join(samples.withColumnRenamed("replies", "sample_replies"), "chunk", "left")
    replies = reliable_checkpoint(ask(chunks, tied, buckets, partitions, earlier=True))
    chunks = chunks.join(replies, "chunk", "left")
    return chunks.mapInArrow(remove, "doc_id long, text_key long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many repeat an earlier passage, in how many runs, and the rest's digest."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", sha256(F.col("kept")).alias("kept_sha256"))
