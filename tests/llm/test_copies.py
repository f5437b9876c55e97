"""Exact and near duplicates against brute force, on small rows made up for the tests."""

import re

import numpy as np
import pytest
import xxhash

from visitflow.llm import exact_copies, near_copies
from visitflow.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, component_id string, row string"
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew coffee in tiny blue cups".split()


def odd_texts():
    """Made-up texts: copies, near copies, nulls, blanks, one word, a long one, and equal beginnings."""
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(WORDS, 120)) for _ in range(6)]
    near = [t.replace(" fox ", " cat ", 1) for t in base for _ in range(2)]
    hot = [base[0]] * 40
    same_start = ["x" * 80 + c for c in "aabbc"]
    return [*base, *near, *hot, *same_start, None, "", " \t\n", "one", "ONE", "é" * 50, " ".join(base) * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 97, t, "clash", None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copy_groups(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = exact_copies.exact_copy_groups(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        equal = [i for i, t in texts.items() if t == texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(equal), len(equal), row.doc_id == max(equal))


def test_more_digits_give_the_same_groups(docs):
    one, three = (exact_copies.exact_copy_groups(docs, ends).toPandas().sort_values("doc_id") for ends in ((64,), (1, 80, 81)))
    assert one.values.tolist() == three.values.tolist()


def test_drop_exact_copies_keeps_one_row_of_each_text(spark, docs):
    twice = docs.unionByName(docs).unionByName(spark.createDataFrame([(None, "no id", "", ""), (None, "no id", "", "")], SCHEMA))
    kept = exact_copies.drop_exact_copies(twice)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r.text or "" for r in rows) == sorted({t or "" for t in odd_texts()} | {"no id"})


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """Smallest key reachable from each one over values at most four bits apart."""
    found = {}
    for start in sorted(prints):
        todo = [start] if start not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo += [j for j, p in prints.items() if (p ^ prints[at]).bit_count() <= 4]
    return found


def test_near_copy_groups(docs):
    prints = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    reachable = smallest_reachable(prints)
    found = near_copies.near_copy_groups(docs).collect()
    assert len(found) == len(prints)
    for row in found:
        assert (int(row.fingerprint, 16), row.component_id) == (prints[row.doc_id], reachable[row.doc_id])
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == set(reachable.values())


def test_cells_of_any_size_connect_the_same_fingerprints():
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    prints = np.unique([s ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 3))) for s in seeds for _ in range(60)])
    reachable = smallest_reachable({int(p): int(p) for p in prints})
    a, b = near_copies.cell_links(np.zeros(len(prints), np.int64), prints, 4)
    assert (np.bitwise_count(a ^ b) <= 4).all()
    assert len(a) == len(prints) - len(set(reachable.values()))


def test_every_near_pair_shares_a_cell():
    rng = np.random.default_rng(6)
    masks = [m % (1 << 64) for m in near_copies._cell_masks(4)]
    for _ in range(300):
        a = int(rng.integers(0, 1 << 63))
        b = a ^ sum(1 << int(i) for i in rng.choice(64, 4, replace=False))
        p, q = (int(near_copies._points(np.array([x], np.uint64))[0]) for x in (a, b))
        assert (p ^ q).bit_count() <= (a ^ b).bit_count()
        assert any((p ^ q) & m == 0 for m in masks)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 150), (200, 150)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == dict.fromkeys(range(1, 41), 1) | dict.fromkeys(range(100, 130), 100) | {150: 150, 200: 150}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        exact_copies.exact_copy_groups(none),
        exact_copies.drop_exact_copies(none),
        near_copies.near_copy_groups(none),
        near_copies.drop_near_copies(none),
    ):
        assert result.count() == 0
