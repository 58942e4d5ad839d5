"""Line, near-duplicate and passage de-duplication against plain Python versions."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from niaga.llm import byte_repeats, line_dedup, simhash_index
from niaga.llm.components import connected_components

LONG = "This made-up line is long enough to count as a repeated one"


def prose(random_, n):
    return " ".join("".join(random_.choices("abcdefghij", k=random_.randint(2, 7))) for _ in range(n))


def test_common_lines_stay_in_the_largest_id_only(documents):
    texts = [f"own {i}\n  {LONG.upper() if i % 2 else LONG}\t\n{LONG}" for i in range(5)] + ["short\nshort"] * 6
    rows = {r.doc_id: r for r in line_dedup.dedupe_lines(documents(texts)).collect()}
    assert [rows[i].kept_text for i in range(4)] == [f"own {i}" for i in range(4)]
    assert rows[4].kept_text == texts[4] and (rows[4].n_lines, rows[4].n_dropped) == (3, 0)
    assert rows[3].n_dropped == 2 and rows[7].kept_text == "short\nshort"


def test_lines_below_the_document_count_stay(documents):
    rows = line_dedup.dedupe_lines(documents([f"{LONG}\n{LONG}"] * 4)).collect()
    assert all(r.kept_text == f"{LONG}\n{LONG}" for r in rows)


def test_only_ascii_letters_lose_their_case(spark):
    keys = spark.createDataFrame([("ABC É",), ("\x0b abc é \r",), (" ABC",)], "line string").select(line_dedup.line_key(F.col("line"))).collect()
    assert [k[0] for k in keys] == ["abc É", "abc é", " abc"]


def test_runs_are_merged_by_level_and_hold_each_line_once(spark):
    runs, added = line_dedup.LineRuns(spark, fanout=2), []
    for doc_id in range(5, 0, -1):
        batch = spark.createDataFrame([(doc_id, 1, 1), (doc_id, doc_id, 9), (doc_id - 1, doc_id, 9)], "doc_id long, hash_1 long, hash_2 long")
        added.append(sorted(tuple(r) for r in runs.add(batch).collect()))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert added == [[(1, 1, 5), (5, 9, 5)], [(4, 9, 4)], [(3, 9, 3)], [(2, 9, 2)], [(1, 9, 1)]]


def plain_line_dedup(texts, min_docs, min_chars):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(i)
    goes = lambda i, line: len(holders.get(key(line), ())) >= min_docs and max(holders[key(line)]) != i
    return {i: "\n".join(x for x in (t or "").split("\n") if not goes(i, x)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_line_dedup_equals_a_plain_version(documents, batches):
    rng = random.Random(8)
    lines = ["", "short", " Tab\tin it ", "ÉCOLE one", "école one", "Plain LINE", "plain line\x0b", "\xa0plain line", *(f"line number {i}" for i in range(12))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 9))) for _ in range(120)] + [None, ""]
    rows = line_dedup.dedupe_lines(documents(texts), min_docs=3, min_chars=6, batches=batches).collect()
    assert {r.doc_id: r.kept_text for r in rows} == plain_line_dedup(texts, 3, 6)
    assert all(r.n_lines - r.n_dropped == r.kept_text.count("\n") + 1 or not r.kept_text for r in rows)


def test_fingerprints_equal_a_plain_version(documents):
    texts = [None, " \n", "one two", "One\ttwo three", "é É x y z " * 7, "a b c " * 9, prose(random.Random(9), 200)]

    def plain(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ")
        words = [w for w in words if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(len(words) - 2, min(len(words), 1)))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash_index.near_duplicates(documents(texts)).collect()
    assert {r.doc_id: r.print % (1 << 64) for r in rows} == {i: plain(t) for i, t in enumerate(texts)}


def groups_of(prints, ids, max_bits):
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return {ids[i]: ids[root[i]] for i in range(len(ids))}


@pytest.mark.parametrize("part_rows", [8, 512])
def test_links_connect_all_close_fingerprints(spark, part_rows):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(150):  # neighbours, and neighbours of neighbours
        prints.append(prints[rng.randrange(len(prints))] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash_index.link_cells(spark.createDataFrame([(p,) for p in signed], "print long"), 3, part_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected, names = groups_of(prints, signed, 3), {}
    for node, group in expected.items():
        assert names.setdefault(group, found.get(node, node)) == found.get(node, node)
    assert len(set(names.values())) == len(names)


def test_near_copies_share_a_component(documents):
    rng = random.Random(5)
    text = prose(rng, 400)
    rows = simhash_index.near_duplicates(documents([prose(rng, 300), text, text.upper(), text + " end", None, " "])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert {r.print for r in rows if r.doc_id > 3} == {0}


def without_repeats(texts, length):
    seen, kept = set(), []
    for text in texts:
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            gone[i:i + length] |= data[i:i + length] in seen
            seen.add(data[i:i + length])
        kept.append(bytes(np.frombuffer(data, np.uint8)[~gone]))
    return kept


@pytest.mark.parametrize("chunk_bytes", [1500, 4 << 20])
def test_repeated_bytes_go_wherever_they_start(documents, chunk_bytes):
    rng = random.Random(7)
    parts = [prose(rng, 40) for _ in range(6)]
    texts = ["".join(rng.choice(parts)[rng.randrange(60):rng.randrange(100, 250)] + "é" * rng.randrange(3) for _ in range(4)) for _ in range(25)]
    texts += [texts[3], "a" * 500, "short", "short", texts[5][:99], texts[5][:100]]
    rows = sorted(byte_repeats.remove_repeats(documents(texts), chunk_bytes=chunk_bytes, bucket_bytes=4000).collect())
    assert [bytes(r.kept) for r in rows] == without_repeats(texts, 100)
    assert all(r.n_bytes == len(r.kept) + r.n_removed and (r.n_spans > 0) == (r.n_removed > 0) for r in rows)


def test_strings_that_share_a_number_of_their_fingerprints_stay_apart(monkeypatch):
    prints = np.array([[7, 5, 7, 7, 5], [1, 2, 3, 1, 2]], np.uint64)
    monkeypatch.setattr(byte_repeats, "fingerprints", lambda *_: prints)
    chunk = byte_repeats.Chunk(np.zeros(5, np.uint8), np.array([5]), np.zeros(1, bool))
    found = byte_repeats.Distinct.of(chunk, np.arange(5), 100, 2)
    assert found.values.T.tolist() == [[5, 2], [7, 1], [7, 3]]
    assert (found.first.tolist(), found.place.tolist(), found.count.tolist()) == ([1, 0, 2], [1, 0, 2, 1, 0], [2, 2, 1])


def test_packed_entries_come_back():
    numbers = np.array([0, 0, 3, 1 << 40, (1 << 64) - 1], np.uint64)
    seconds, owners = np.array([9, 65535, 0, 1, 2], np.uint16), np.array([0, 70000, 1, 1, 0])
    got = byte_repeats.unpack_entries(byte_repeats.pack_entries(numbers, seconds, owners), 5)
    assert [g.tolist() for g in got] == [numbers.tolist(), seconds.tolist(), owners.tolist()]


def test_no_table_stays_in_the_catalog(spark, documents):
    before = len(spark.catalog.listTables())
    assert byte_repeats.remove_repeats(documents(["one", "two"])).count() == 2
    assert len(spark.catalog.listTables()) == before


def test_cover_has_every_shift():
    assert {(a - b) % byte_repeats.PERIOD for a in byte_repeats.COVER for b in byte_repeats.COVER} == set(range(byte_repeats.PERIOD))


@pytest.mark.parametrize("run", [line_dedup.dedupe_lines, simhash_index.near_duplicates, byte_repeats.remove_repeats])
def test_odd_and_empty_tables(run, odd_documents, no_documents):
    clashing = odd_documents.withColumn("text_key", F.lit("x")).withColumn("row", F.lit(1)).withColumn("print", F.lit(2))
    assert run(clashing).count() == odd_documents.count()
    assert run(no_documents).count() == 0
