"""Byte-level byte-pair encoding and decoding in time linear in the text.

Merging pairs by rank, the definition of the encoding, takes a pass over a word for each merge.
The same tokens come from a search that goes from left to right: a token sequence is the encoding
exactly if each two neighbours are, by themselves, the encoding of their joined bytes. An
Aho-Corasick automaton over the vocabulary finds the longest token at each place; the search takes
it if it fits its left neighbour, else the next shorter one, and steps back if none fits. Whether
two tokens fit is worked out once, from the merges that made them, and remembered.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from niaga.llm.common import read_table, sha256

# Tasks get this module with their functions, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The pattern that cuts a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters only, where the standard library is faster. To be compiled with
#: ``re.ASCII``: else its white space includes the control characters 0x1C to 0x1F.
ASCII_SPLIT = SPLIT.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9").replace(" ?A-Za-z+", " ?[A-Za-z]+").replace(" ?0-9+", " ?[0-9]+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Pieces, and pairs of tokens, that a task remembers before it starts anew.
REMEMBERED = 150_000


class BytePairs:
    """One vocabulary: ``ranks`` is the text of a rank file, a base-64 token and its id on each line."""

    def __init__(self, ranks: bytes):
        import ahocorasick
        import regex

        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():  # each byte is the character with its number
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.longest_token = max(map(len, self.ids))
        self.any_pieces, self.ascii_pieces = regex.compile(SPLIT).findall, re.compile(ASCII_SPLIT, re.ASCII).findall
        self.known: dict[str, bytes] = {}
        self.fits: dict[int, bool] = {}
        self.made_of: dict[bytes, tuple[bytes, bytes] | None] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one, by the definition: merge the pair with the lowest
        rank, the leftmost first. None for a single byte, or if merging never makes the token."""
        if token not in self.made_of:
            parts, last = [token[i:i + 1] for i in range(len(token))], None
            while len(parts) > 1:
                rank, i = min((self.ids.get(a + b, sys.maxsize), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == sys.maxsize:
                    last = None
                    break
                last = (parts[i], parts[i + 1])
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.made_of[token] = last
        return self.made_of[token]

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether the joined bytes of two tokens are encoded as these two.

        Goes back through the merges that made them, the latest first. The parts beside the border
        would have merged if their pair's rank came before the merge that made either one longer.
        """
        ids, left_until, right_until = self.ids, sys.maxsize, sys.maxsize
        if (len(left) > 1 and not self.halves(left)) or (len(right) > 1 and not self.halves(right)):
            return False
        while True:
            rank = ids.get(left + right)
            if rank is not None and rank < left_until and rank <= right_until:  # of equal pairs, the left one is first
                return False
            made_left = ids[left] if len(left) > 1 else -1
            made_right = ids[right] if len(right) > 1 else -1
            if made_left > made_right:
                left_until, left = made_left, self.halves(left)[1]
            elif made_right >= 0:
                right_until, right = made_right, self.halves(right)[0]
            else:
                return True

    def fit(self, before: int, rank: int) -> bool:
        """``compatible`` by id, remembered."""
        found = self.fits.get(before << 24 | rank)
        if found is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            found = self.fits[before << 24 | rank] = self.compatible(self.tokens[before], self.tokens[rank])
        return found

    def search(self, data: bytes) -> list[int]:
        """The encoding from left to right, stepping back from places where nothing fits.

        Starts with the automaton's longest matches one after another, up to the first that does not
        fit the one before. The tokens before a place follow from the text before it. So a token
        that failed at a place would fail there again, and no place is reached twice by the same way.
        """
        text, ids, longest = data.decode("latin-1"), self.ids, self.automaton.longest_prefix
        most, fits, tokens = self.longest_token, self.fits.get, self.tokens
        taken = [rank for _, rank in self.automaton.iter_long(text)]
        for i, pair in enumerate(zip(taken, taken[1:]), 1):
            if not (fits(pair[0] << 24 | pair[1]) or self.fit(*pair)):
                break
        else:
            return taken
        limit = len(tokens[taken[i]]) - 1
        del taken[i:]
        at, size, before = sum([len(tokens[t]) for t in taken]), len(data), taken[-1]
        while at < size:
            length = longest(text[at:at + most]) if limit < 0 else limit
            limit = -1
            while length:
                rank = ids.get(data[at:at + length])
                if rank is not None:
                    if before < 0 or fits(before << 24 | rank) or self.fit(before, rank):
                        break
                length -= 1
            if length:
                taken.append(rank)
                before, at = rank, at + length
            else:
                length = len(tokens[taken.pop()])
                before, at, limit = taken[-1] if taken else -1, at - length, length - 1
        return taken

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one piece, four bytes each."""
        data = piece.encode()
        whole = self.ids.get(data)
        found = array("i", self.search(data) if whole is None else (whole,)).tobytes()
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(data) <= 64:
            self.known[piece] = found
        return found

    def pieces(self, text: str) -> list[str]:
        return self.ascii_pieces(text) if text.isascii() else self.any_pieces(text)

    def encode(self, text: str) -> np.ndarray:
        known, new = self.known.get, self.encode_piece
        return np.frombuffer(b"".join([known(p) or new(p) for p in self.pieces(text)]), np.int32)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's text. ``path`` is a file, or a folder with ``RANKS_FILE``; default: $TOKENIZER_DIR."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, RANKS_FILE) if os.path.isdir(path) else path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``ids``, the token ids of the whole ``text``; a null text has none, like an empty one.

    Any other columns stay as they are, but for one that is itself named ``ids``, which is replaced.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [pairs.encode(t.as_py() or "") for t in part["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "ids"])

    docs = docs.drop("ids")
    return docs.mapInArrow(encode, T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the token ids in ``ids`` stand for; null ids give no bytes."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        tokens = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())
        for batch in batches:
            # The bytes of all tokens, one after another, are the texts; only the borders are missing.
            ids = batch["ids"].fill_null([]) if batch["ids"].null_count else batch["ids"]
            ends = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            taken = tokens.take(ids.flatten())
            borders = np.frombuffer(taken.buffers()[1], np.int32)[ends]
            column = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(borders), taken.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def encoded_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per row of (doc_id, text): how many tokens, and the digests of the ids and of the decoded bytes."""
    encoded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          sha256(F.array_join("ids", " ")).alias("ids_sha256"),
                          sha256(F.col("decoded")).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes each document with the 50,000-token vocabulary in $TOKENIZER_DIR."""
    return encoded_digests(read_table(spark, root, "documents"), read_ranks())
