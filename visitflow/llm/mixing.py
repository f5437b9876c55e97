"""Mixing sources to target weights with proportionate fair scheduling.

Every source's documents are cut into blocks of equal size, and time runs in slots of one block each. Think of all
sources being read side by side, each at the rate of its weight; when one runs out, the others speed up in
proportion. Block `k` of a source is released in the slot in which its reading begins there, and due by the end of
the slot in which it ends. Each slot goes to the released block that is due first. No source is then ever a whole
block ahead of or behind its share, from the first slot to the last.

The schedule is made of whole blocks only. Their number is bounded, since blocks grow with a very large corpus, so
one process makes the schedule whatever the size, and each document looks its block up. All documents are used
exactly once.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.storage import saved

#: Characters in a block, unless that makes more than `MOST_BLOCKS`.
BLOCK_CHARS = 100_000
MOST_BLOCKS = 1_000_000
#: Pieces into which each source is cut to number its characters; a hot source is spread over as many tasks.
LANES = 1024


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple[str, int, int]]:
    """Source, block (from 0) and slot of all `blocks` of every source.

    Sources without a positive weight follow when all others have run out, in proportion to their sizes.
    """
    live = {s: float(weights[s]) for s, n in sorted(blocks.items()) if n > 0 and weights.get(s, 0) > 0}
    placed = _fair(blocks, live)
    others = {s: float(n) for s, n in sorted(blocks.items()) if n > 0 and s not in live}
    return placed + [(source, block, len(placed) + slot) for source, block, slot in _fair(blocks, others)]


def _fair(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple[str, int, int]]:
    # Time is measured by what a source of weight one has been read: block k of weight w is read from (k - 1) / w to k / w.
    ends = sorted((blocks[s] / w, s) for s, w in weights.items())[::-1]
    waiting = [(0.0, s, 0) for s in weights]
    heapq.heapify(waiting)
    ready: list[tuple[float, str, int]] = []
    placed: list[tuple[str, int, int]] = []
    exact = sum(map(Fraction, weights.values()), Fraction(0))
    time, rate = 0.0, float(exact)
    for slot in range(sum(blocks[s] for s in weights)):
        room = 1.0
        while ends and (ends[-1][0] - time) * rate <= room:
            room = max(0.0, room - (ends[-1][0] - time) * rate)
            time, gone = ends.pop()
            exact -= Fraction(weights[gone])
            rate = float(exact)
        time += room / rate if ends else 0.0
        # A release by a rounding error before the slot's end belongs to the next one.
        while waiting and (waiting[0][0] < time * (1 - 1e-13) or not ready):
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, ((block + 1) / weights[source], source, block))
        _, source, block = heapq.heappop(ready)
        placed.append((source, block, slot))
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, ((block + 1) / weights[source], source, block + 1))
    return placed


def smoothed_weights(sizes: dict[str, int], power: float = 0.5) -> dict[str, float]:
    """Target weights between even (`power` 0) and proportional to size (`power` 1)."""
    return {source: float(size) ** power for source, size in sizes.items() if size > 0}


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def _placed(docs: DataFrame, weights: dict[str, float] | None, block_chars: int) -> DataFrame:
    """`docs` with `__block` and `__slot`."""
    rows = docs.withColumns(
        {
            "__source": _source(),
            "__lane": F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.lit(LANES)),
            "__chars": F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("bigint"),
        }
    )
    lanes = saved(rows.groupBy("__source", "__lane").agg(F.sum("__chars").alias("__lane_chars")))
    sizes = {s: n for s, n in lanes.groupBy("__source").agg(F.sum("__lane_chars")).collect()}
    block_chars = max(block_chars, ceil(sum(sizes.values()) / MOST_BLOCKS))
    blocks = {s: n // block_chars + 1 for s, n in sizes.items()}
    placed = schedule(blocks, smoothed_weights(sizes) if weights is None else weights)
    names, kinds = ["__source", "__block", "__slot"], [pa.string(), pa.int64(), pa.int64()]
    columns = zip(*placed, strict=True) if placed else [[]] * 3
    slots = docs.sparkSession.createDataFrame(pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names))
    # A source has at most `LANES` rows here.
    before = Window.partitionBy("__source").orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = lanes.select("__source", "__lane", F.coalesce(F.sum("__lane_chars").over(before), F.lit(0)).alias("__lane_start"))
    within = Window.partitionBy("__source", "__lane").orderBy(F.xxhash64("doc_id"), "doc_id", "__chars")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("__before", F.coalesce(F.sum("__chars").over(within), F.lit(0)))
        .join(starts, ["__source", "__lane"])
        .withColumn("__block", F.floor((F.col("__lane_start") + F.col("__before")) / block_chars).cast("bigint"))
        .join(F.broadcast(slots), ["__source", "__block"])
    )


def schedule_documents(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with the place of each row in the mixture: `mix_block` within its source, `mix_slot` overall.

    `weights` gives the target share of each source; by default shares follow the square root of source sizes.
    Rows in order of `mix_slot` form the mixture. Within a source, documents are shuffled by a hash of their id.
    A document belongs to the block in which it begins; null and empty texts take no room. A null `source` is a
    source of its own, the same as the empty one. Columns of `docs` named like the results are replaced. The driver
    holds one small row per source and block, `MOST_BLOCKS` and one for each source at most.
    """
    kept = [name for name in docs.columns if name not in ("mix_block", "mix_slot")]
    return _placed(docs, weights, block_chars).select(*kept, F.col("__block").alias("mix_block"), F.col("__slot").alias("mix_slot"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs`, all columns as they are, in the order of the mixture: reading its files in order gives the target shares."""
    return _placed(docs, weights, block_chars).orderBy("__slot", F.xxhash64("doc_id"), "doc_id").select(*docs.columns)
