"""Line dedup, SimHash groups and packing against brute force on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from blotter.llm.line_runs import drop_shared_lines, rewrite_documents
from blotter.llm.packing import best_fit_decreasing, pack_documents, pack_into
from blotter.llm.simhash import covering_masks, keep_one_of_each_group, linking_forest, near_duplicates, simhash


def kept_lines(rows, min_chars, min_docs):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    gone = {k for k, docs in holders.items() if len(k) >= min_chars and len(docs) >= min_docs}
    return {
        doc: "\n".join(x for x in (text or "").split("\n") if key(x) not in gone or max(holders[key(x)]) == doc)
        for doc, text in rows
    }


def test_shared_lines_match_brute_force(spark):
    pick = random.Random(3)
    pool = [f"line number {i} that documents may share" for i in range(30)]
    rows = [(d, "\n".join(pick.choice(pool) for _ in range(pick.randint(0, 6)))) for d in range(60)]
    for batches, fanout in ((1, 2), (7, 2)):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = drop_shared_lines(docs, 20, 3, batches, fanout).collect()
        assert {r.doc_id: r.text for r in found} == kept_lines(rows, 20, 3)
        assert all(r.n_lines == dict(rows)[r.doc_id].count("\n") + 1 for r in found)


def test_shared_lines_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in drop_shared_lines(odd_docs).collect()}
    assert found[1].text == "first own line" and found[1].n_dropped == 1
    assert found[3].n_dropped == 0 and found[4].text is None and found[5].n_lines == 1
    assert rewrite_documents(odd_docs).columns == odd_docs.columns
    assert drop_shared_lines(no_docs).count() == 0


def test_covering_masks_miss_any_three_bits():
    masks = covering_masks(list(range(64)), 3)
    pick = random.Random(1)
    for _ in range(2000):
        flipped = sum(1 << b for b in pick.sample(range(64), 3))
        assert any(not m & flipped for m in masks)


def test_linking_forest_connects_what_links_connect():
    pick = np.random.default_rng(2)
    prints = np.unique(pick.integers(0, 1 << 12, 300))
    a, b = linking_forest(prints, 1)
    assert len(a) < len(prints) and (np.bitwise_count(a ^ b) <= 1).all()


def groups(prints, radius):
    parent = {d: d for d in prints}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for x in prints:
        for y in prints:
            if (prints[x] ^ prints[y]).bit_count() <= radius and root(x) != root(y):
                parent[max(root(x), root(y))] = min(root(x), root(y))
    return {d: root(d) for d in prints}


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(5)
    base = [[pick.choice("abcdefghij") * pick.randint(1, 4) for _ in range(80)] for _ in range(6)]
    rows = []
    for d in range(150):
        words = list(pick.choice(base))
        for _ in range(pick.randint(0, 2)):
            words[pick.randrange(80)] = "changed"
        rows.append((d, " ".join(words)))
    expected = groups({d: simhash(t.encode(), 3) for d, t in rows}, 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # A limit of one sends every bucket through the second family of masks.
    for crowded in (4096, 1):
        found = near_duplicates(docs, 3, 3, crowded).collect()
        assert {r.doc_id: r.component_id for r in found} == expected


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert found[4].fingerprint == "0" * 16 and found[6].component_id == found[4].component_id == 4
    assert found[8].component_id == 7
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and {4, 7}.issubset({r.doc_id for r in kept.collect()})
    assert near_duplicates(no_docs).count() == 0


def test_repeated_ids_and_rows_lose_only_copies(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long), (2, long), (2, "quite another text of its own"), (3, "third text"), (3, "third text"), (3, "third text"), (None, long)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[6]], key=str)


def test_best_fit_decreasing_fills_the_tightest_shard():
    assert best_fit_decreasing([(6, 1), (5, 1), (4, 1), (3, 1)], 10) == [(1, 0), (1, 1), (1, 0), (1, 1)]
    pick = random.Random(4)
    sizes = sorted({pick.randint(1, 500): pick.randint(1, 20) for _ in range(80)}.items(), reverse=True)
    loads = [0] * 9
    at = iter([s for s, n in sizes for _ in range(n)])
    for count, shard in pack_into(sizes, 9):
        loads[shard] += sum(next(at) for _ in range(count))
    assert next(at, None) is None and max(loads) - min(loads) <= 20


def test_packing_splits_a_hot_group_and_numbers_slots(spark):
    rows = [(d, "copied text " * 5 if d % 3 == 0 else f"text {d} " * (d % 17)) for d in range(900)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert sorted(r.doc_id for r in packed) == list(range(900))
    loads = [sum(r["size"] for r in packed if r.shard == s) for s in range(5)]
    assert max(loads) < 1.02 * min(loads)
    for s in range(5):
        slots = sorted(r.slot for r in packed if r.shard == s)
        assert slots == list(range(len(slots)))


def test_equal_texts_share_a_shard(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    packed = pack_documents(docs, 40).join(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    loads = {r.shard: r.bytes for r in packed.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    fair = sum(loads.values()) / 40
    spread = packed.groupBy("text").agg(F.sum("size").alias("bytes"), F.count_distinct("shard").alias("shards"))
    assert spread.where((F.col("shards") > 1) & (F.col("bytes") <= fair)).count() == 0
    assert len(loads) == 40 and max(loads.values()) < 1.05 * fair


def test_packing_odd_rows(odd_docs, no_docs):
    assert pack_documents(odd_docs, 3).count() == 11
    assert pack_documents(no_docs, 3).count() == 0
