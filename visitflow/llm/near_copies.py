"""Near-duplicate documents by SimHash.

A document's fingerprint is the bitwise majority of the hashes of its word shingles; documents whose
fingerprints differ in few bits are near copies.

Pairs are found in a space where distance is easy to index. Each fingerprint is cut into 32 segments of two
bits and mapped to the number of set bits per segment. The Manhattan distance of two such points never
exceeds the number of differing bits, so the points in range are a superset of the pairs wanted. The range
join is an equality join on grid cells: cut the 32 coordinates into `bits + 4` groups, and two points within
distance `bits` agree exactly on at least four groups, so they share the cell of some choice of four. Pairs
in a cell are checked for Manhattan distance first and then for the exact number of differing bits.

A point's coordinates are stored in unary (0, 1, 2 as 00, 01, 11), which makes the Manhattan distance the
number of differing bits of two stored points.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.components import connected_components
from visitflow.llm.storage import saved

#: Groups of coordinates on which two linked points are sure to agree.
EQUAL_GROUPS = 4
#: Cells up to this many fingerprints are compared all at once, larger ones by growing clusters.
SMALL_CELL = 24
_LOW_BITS = 0x5555555555555555


def simhash(text: bytes, start: np.ndarray, end: np.ndarray, shingle_words: int) -> int:
    """The fingerprint of one text whose words lie single-spaced at `start` to `end`, as a signed 64-bit number."""
    if not len(start):
        return 0
    last = end[shingle_words - 1 :] if len(end) >= shingle_words else end[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(text[a:b], 42) for a, b in zip(start.tolist(), last.tolist(), strict=False)])
    votes, count = np.zeros(64, np.int64), len(hashes) // 8
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for i in range(0, count, 1 << 16):
        votes += np.unpackbits(rows[i : i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def _single_spaced(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    words = text.lower().split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(lengths + 1) - 1
    return b" ".join(words), end - lengths, end


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """`doc_id` and `fingerprint` (a bigint holding the 64 bits) of every row of `docs`.

    Words are runs without ASCII white space, with A-Z lower-cased; the shingles of `shingle_words` words are
    hashed with XXH64 (seed 42), repeats included. A shorter text is one shingle; one without words, or null,
    has fingerprint zero.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(*_single_spaced(t.as_py() or b""), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    kept = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return kept.mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def _in_unary(fingerprint: Column) -> Column:
    """The point of a fingerprint: set bits per two-bit segment, in unary."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(fingerprint.bitwiseOR(shifted).bitwiseAND(F.lit(_LOW_BITS)))


def _cell_masks(bits: int) -> list[int]:
    """For each choice of four groups of segments, the bits that these groups take in a point, signed."""
    groups = np.array_split(np.arange(32), bits + EQUAL_GROUPS)
    masks = [sum(3 << 2 * int(s) for g in chosen for s in g) for chosen in combinations(groups, EQUAL_GROUPS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _points(fingerprint: np.ndarray) -> np.ndarray:
    low, one = np.uint64(_LOW_BITS), np.uint64(1)
    shifted = fingerprint >> one
    return ((fingerprint & shifted & low) << one) | ((fingerprint | shifted) & low)


def _close(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """Whether pairs differ in at most `bits` bits; only pairs within that Manhattan distance are compared exactly."""
    near = np.bitwise_count(_points(a) ^ _points(b)) <= bits
    at = np.flatnonzero(near)
    a, b = np.broadcast_to(a, near.shape)[at], np.broadcast_to(b, near.shape)[at]
    near[at] = np.bitwise_count(a ^ b) <= bits
    return near


def cell_links(cell: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints of each cell; rows of a cell are consecutive.

    Small cells give every near pair. In a large one, clusters grow from one member at a time over those not
    yet reached, which gives one link per member instead of one per pair and connects the same members.
    """
    first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    size = np.diff(np.r_[first, len(cell)])
    a, b = [], []
    small = np.repeat(size <= SMALL_CELL, size)
    for step in range(1, min(SMALL_CELL, int(size.max(initial=1)))):
        at = np.flatnonzero((cell[step:] == cell[:-step]) & small[step:])
        at = at[_close(prints[at], prints[at + step], bits)]
        a.append(prints[at])
        b.append(prints[at + step])
    for i in np.flatnonzero(size > SMALL_CELL):
        rest = prints[first[i] : first[i] + size[i]]
        while len(rest):
            frontier, rest = [rest[0]], rest[1:]
            while frontier and len(rest):
                member = frontier.pop()
                near = _close(rest, member, bits)
                if near.any():
                    a.append(np.full(int(near.sum()), member))
                    b.append(rest[near])
                    frontier.extend(rest[near])
                    rest = rest[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (`a`, `b`) between distinct fingerprints that connect all those within `bits` differing bits."""
    masks = _cell_masks(bits)
    point = _in_unary(F.col("fingerprint"))
    cells = prints.select(
        "fingerprint",
        F.posexplode(F.transform(F.array(*[F.lit(m) for m in masks]), lambda m: m.bitwiseAND(point))).alias("choice", "cell"),
    ).select(F.xxhash64("choice", "cell").alias("cell"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, found = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def linked(cell: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            links = cell_links(cell, found, bits)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], ["a", "b"])

        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            found = np.concatenate([found, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on in the next batch
            if whole:
                yield linked(cell[:whole], found[:whole])
                cell, found = cell[whole:], found[whole:]
        if len(cell):
            yield linked(cell, found)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a bigint, b bigint").distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = 4, bits: int = 4) -> DataFrame:
    """The near-copy group of every row of `docs`.

    Columns: `doc_id`; `fingerprint`, as 16 hexadecimal digits; `component_id`, the smallest `doc_id` that can
    be reached over documents linked pairwise by at most `bits` differing bits. A document without words has
    fingerprint zero and is linked like any other. Rows with a null `doc_id` are returned and never give a
    group its id; if a group has no other rows, its id is null. Other columns of `docs` are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = saved(rooted)
    ids = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = groups.join(ids, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, bits: int = 4) -> DataFrame:
    """`docs` with one document of each near-copy group left, the one with the smallest `doc_id`.

    Documents without an id cannot be told apart and are all kept.
    """
    groups = near_copy_groups(docs, shingle_words, bits)
    dropped = groups.where("component_id < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
