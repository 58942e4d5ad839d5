"""Equal texts against a plain Python version. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from niaga.llm import block_names


def plain_groups(rows):
    """(keep_id, group_size) for each (doc_id, text)."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {d: (min(g)[1], len(g)) for g in groups.values() for _, d in g}


def narrow_hash(block, seed):
    """A key that different blocks share, until the seed is large."""
    return [F.pmod(F.xxhash64(block), F.lit(4 << min(8 * seed, 58))).alias("key_1"), F.lit(0).alias("key_2")]


@pytest.mark.parametrize("block_chars, keys", [(3, block_names.two_hashes), (7, narrow_hash), (4096, block_names.two_hashes)])
def test_groups_equal_a_plain_version(documents, block_chars, keys):
    rng = random.Random(1)
    parts = ["ab", "ba", "é🙂", "a", " ", "\n", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(300)]
    long = "".join(rng.choices(parts, k=400))
    texts += [None, "", long, long + " ", long + "a", long[:-1], "b" + long, long[:200] + "\t" + long[200:]]
    rows = block_names.exact_copies(documents(texts), block_chars, keys).collect()
    assert {r.document.doc_id: (r.keep_id, r.group_size) for r in rows} == plain_groups(enumerate(texts))
    assert len(rows) == len(texts) and all(r.kept == (r.document.doc_id == r.keep_id) for r in rows)


def test_only_one_of_repeated_rows_stays(odd_documents, no_documents):
    clashing = odd_documents.withColumn("row", F.lit(1)).withColumn("name", F.lit("x")).withColumn("document", F.lit(2))
    rows = block_names.exact_copies(clashing).collect()
    assert len(rows) == odd_documents.count() and sum(r.kept for r in rows) == 4
    assert {r.keep_id for r in rows if r.document.doc_id in (1, 2, 3)} == {3}
    assert block_names.exact_copies(no_documents).count() == 0
