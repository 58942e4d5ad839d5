"""Finds equal texts by naming their blocks, so that each text gets one integer that no other text has.

Texts are cut into blocks of a fixed size. All distinct blocks are sorted, and their places are
their names: two blocks have the same name if and only if they are equal. Then each two adjacent
names of a text are named as a pair in the same way, until every text has a single name. That takes
one pass for each doubling of the longest text, and after the blocks only integers travel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm.common import read_table, sha256, stored

BLANKS = r"[\x20\x09-\x0D]+"
#: Names of a pass start at a multiple of this, so that no two passes give the same name.
PASS_STEP = 1 << 57


def two_hashes(block: Column, seed: int) -> list[Column]:
    """The key by which texts look up the names of their blocks."""
    return [F.xxhash64(F.lit(seed), block).alias("key_1"), F.xxhash64(block, F.lit(seed)).alias("key_2")]


def sorted_names(rows: DataFrame, columns: list[str], keep: list[Column | str], level: int) -> DataFrame:
    """A name for each distinct value of ``columns``, by its place in the sorted order of its partition."""
    return stored(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("uses")).sortWithinPartitions(*columns)
                  .select(*keep, (F.monotonically_increasing_id() + F.lit(level * PASS_STEP)).alias("name")), "names")


def name_blocks(texts: DataFrame, block_chars: int, keys: Callable[[Column, int], list[Column]]) -> DataFrame:
    """(row, names): each text's block names in order, from (row, text).

    Blocks are named by their characters. Texts look names up by a hash, which is exact as long as no two
    blocks share it; that is checked, and if two do, another hash is taken.
    """
    # One pass over the text cuts all its blocks; an empty text is one empty block.
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}+"), F.lit(0))
    blocks = texts.select("row", F.posexplode(F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks)).alias("at", "block"))
    seed, shared = -1, True
    while shared:
        seed += 1
        names = sorted_names(blocks, ["block"], [*keys(F.col("block"), seed)], 0)
        shared = not names.groupBy("key_1", "key_2").count().where("count > 1").isEmpty()
    asked = blocks.select("row", "at", *keys(F.col("block"), seed))
    return in_order(asked.join(names, ["key_1", "key_2"]))


def in_order(named: DataFrame) -> DataFrame:
    """(row, names) from (row, at, name)."""
    names = F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda n: n["name"])
    return stored(named.groupBy("row").agg(names.alias("names")), "block-names")


def text_names(texts: DataFrame, block_chars: int = 4096, keys: Callable[[Column, int], list[Column]] = two_hashes) -> DataFrame:
    """(row, n_blocks, name) from (row, text): two texts are equal if and only if both values are."""
    left = name_blocks(texts, block_chars, keys).withColumn("n_blocks", F.size("names"))
    one_name = lambda rows: rows.where(F.size("names") == 1).select("row", "n_blocks", F.get("names", F.lit(0)).alias("name"))
    done, level = one_name(left), 0
    left = left.where(F.size("names") > 1)
    while not left.isEmpty():
        level += 1
        # The last name of an odd number is paired with -1, which is no name.
        pairs = F.transform(F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)), lambda i: F.struct(
            F.get("names", i).alias("first"), F.coalesce(F.get("names", i + 1), F.lit(-1)).alias("second")))
        pairs = left.select("row", "n_blocks", F.posexplode(pairs).alias("at", "pair")).select("row", "n_blocks", "at", "pair.*")
        names = sorted_names(pairs, ["first", "second"], ["first", "second"], level)
        left = in_order(pairs.join(names, ["first", "second"])).join(left.select("row", "n_blocks"), "row")
        left = stored(left, "text-names")
        done = done.unionByName(one_name(left))
        left = left.where(F.size("names") > 1)
    return done


def exact_copies(docs: DataFrame, block_chars: int = 4096, keys: Callable[[Column, int], list[Column]] = two_hashes) -> DataFrame:
    """(row, document, digest, keep_id, group_size, kept): one row for each row of documents.

    Texts are equal if they are after white space is deleted; a null text counts as empty. Of equal texts the one with
    the most characters stays, then the one with the smallest id; rows without an id come last, and of
    rows that are the same in all this exactly one stays. ``document`` has the columns of the input, and
    ``digest`` is the SHA-256 of the text without white space.
    """
    docs = stored(docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("document"),
                              F.monotonically_increasing_id().alias("row")), "documents")
    text = F.coalesce("document.text", F.lit(""))
    bare = F.regexp_replace(text, BLANKS, "")
    names = text_names(docs.select("row", bare.alias("text")), block_chars, keys)
    sizes = docs.select("row", F.struct((-F.char_length(text)).alias("shorter"), F.col("document.doc_id").isNull().alias("no_id"),
                                        F.col("document.doc_id").alias("doc_id"), "row").alias("order"))
    members = stored(names.join(sizes, "row"), "members")
    groups = stored(members.groupBy("n_blocks", "name").agg(F.min("order").alias("best"), F.count(F.lit(1)).alias("group_size")), "groups")
    found = members.join(groups, ["n_blocks", "name"]).select("row", F.col("best.doc_id").alias("keep_id"), "group_size",
                                                              (F.col("row") == F.col("best.row")).alias("kept"))
    return docs.select("row", "document", sha256(bare).alias("digest")).join(found, "row")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: which one of its equals stays, how many there are, and the digest of what makes them equal."""
    return exact_copies(read_table(spark, root, "documents")).select(
        "document.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
