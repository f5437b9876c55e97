"""Mixing: deviation from the target shares, and every document exactly once."""

import pytest

from visitflow.llm import mixing


def off_share(blocks, weights):
    """The most blocks that any source is ever away from being read at the rate of its weight, by a plain simulation."""
    order = sorted(mixing.schedule(blocks, weights), key=lambda p: p[2])
    assert [p[2] for p in order] == list(range(sum(blocks.values())))
    seen, read, most = dict.fromkeys(blocks, 0), dict.fromkeys(blocks, 0.0), 0.0
    for source, block, _ in order:
        assert block == seen[source]
        seen[source] += 1
        room = 1.0
        while room > 1e-9:
            live = [s for s in blocks if blocks[s] - read[s] > 1e-9]
            if not live:
                break
            total = sum(weights[s] for s in live)
            step = min([room, *((blocks[s] - read[s]) * total / weights[s] for s in live)])
            for s in live:
                read[s] += step * weights[s] / total
            room -= step
        most = max(most, *(abs(seen[s] - read[s]) for s in blocks))
    return most


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3, "c": 2}, {"a": 1, "b": 1}, {"a": 50} | {f"s{i}": 1 for i in range(50)}, {"a": 0.7071, "b": 0.2929}])
def test_no_source_is_a_block_ahead_or_behind(weights):
    assert off_share({s: 40 + 17 * i for i, s in enumerate(weights)}, weights) < 1


def test_uneven_weights_do_not_drift():
    weights = {"a": 0.7071, "b": 0.2929}
    seen = dict.fromkeys(weights, 0)
    for source, _, slot in mixing.schedule({"a": 707_100, "b": 292_900}, weights):
        seen[source] += 1
        assert abs(seen["a"] - 0.7071 * (slot + 1)) < 1


def test_sources_without_weight_come_last():
    slots = mixing.schedule({"a": 700, "b": 300, "c": 40}, {"a": 0.5, "b": 0.5})
    assert min(slot for source, _, slot in slots if source == "c") == 1000
    assert mixing.schedule({}, {}) == []


def test_shares_hold_until_every_source_has_run_out():
    sizes = {f"s{i:02}": 3 * (i + 1) for i in range(70)}
    assert off_share(sizes, {s: 1 + i % 2 for i, s in enumerate(sizes)}) < 1


def test_documents_follow_target_shares(spark):
    # Made-up texts: source a holds three quarters of all characters.
    rows = [(i, "x" * (50 + i % 7), "a" if i % 4 else "b", "clash") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix_slot string")
    assert {r.mix_slot for r in mixing.mix_sources(docs).collect()} == {"clash"}
    placed = mixing.schedule_documents(docs, {"a": 0.5, "b": 0.5}, block_chars=500).toPandas().sort_values("mix_slot")
    assert sorted(placed.doc_id) == list(range(4000))
    chars = placed[placed.mix_slot < 150].assign(n=lambda d: d.text.str.len()).groupby("source").n.sum()
    assert abs(chars["a"] - chars["b"]) < 1500
    assert placed.groupby(["source", "mix_block"]).mix_slot.nunique().max() == 1
    assert placed.groupby("mix_slot").source.nunique().max() == 1


def test_odd_rows_stay(spark):
    rows = [(None, None, None), (1, "", ""), (1, "", ""), (2, "long " * 100_000, "b"), (3, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0
