"""Byte-level byte-pair encoding and decoding, with the merges run as recursive queries.

A text is cut into words by a pattern. The bytes of all words that a task has not met yet become rows of token and
position. A recursive DuckDB query joins neighbouring tokens to the table of merges and contracts, in every word at
once, the leftmost pair of lowest rank, until no pair is left to merge. Decoding joins ids to the vocabulary and
puts each text's tokens together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies cut text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text, or tokens, handled at once; a longer text is handled alone.
SLICE = 1 << 21
#: Words whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 1 << 20
#: Rows that one query may make, roughly.
ROWS_AT_ONCE = 1 << 22
#: Bytes beyond which a word is encoded in parts.
PART = 128

CONTRACT = """
with recursive parts(word, ids) as (
    select word, list(id order by pos) from letters group by word
    union all
    select word, ids[:place - 1] || [merged] || ids[place + 2:]
    from parts join (
        select word, (min(merged_at) & 4294967295)::int as place, (min(merged_at) >> 32)::int as merged
        from (
            select word, (merged::bigint << 32) + pos as merged_at
            from (select word, unnest(range(1, len(ids))) as pos, unnest(ids[:-2]) as first, unnest(ids[2:]) as second from parts)
            join merges using (first, second)
        )
        group by word
    ) using (word)
)
select word, unnest(ids) as id from (select word, arg_min(ids, len(ids)) as ids from parts group by word order by word)
"""

JOIN_TOKENS = """
select text, array_to_string(list(letters order by pos), '') as letters from ids join vocabulary using (id) group by text
"""


class BytePairs:
    """The vocabulary of a rank file: lines of a token in base64 and its rank, which is also its id."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.is_id = np.zeros(max(self.tokens) + 1, bool)
        self.is_id[list(self.tokens)] = True
        self.pattern = regex.compile(WORDS)
        self.known: dict[str, bytes] = {}
        # Nothing is spilled: every query is bounded by the constants above.
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._query("create table merges as from given", given=pa.table({"first": first, "second": second, "merged": merged}))
        # Each byte is one letter here, since a token need not be valid text.
        letters = pa.table({"id": pa.array(self.tokens, pa.int32()), "letters": [t.decode("latin-1") for t in self.tokens.values()]})
        self._query("create table vocabulary as from given", given=letters)

    def _query(self, sql: str, **tables: pa.Table) -> duckdb.DuckDBPyConnection:
        for name, table in tables.items():
            self.database.register(name, table)
        return self.database.execute(sql)

    def _contract(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids left of each word once no pair can be merged."""
        found: list[np.ndarray] = []
        # A word adds its rows once per merge, so the room it takes grows with the square of its length.
        room = np.cumsum([len(w) ** 2 for w in words]) // ROWS_AT_ONCE
        for some in np.split(np.arange(len(words)), np.flatnonzero(np.diff(room)) + 1):
            batch = [words[i] for i in some.tolist()]
            sizes = np.array([len(w) for w in batch], np.int64)
            word = np.repeat(np.arange(len(batch), dtype=np.int32), sizes)
            pos = np.arange(len(word), dtype=np.int64) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            letters = pa.table({"word": word, "pos": pos, "id": self.byte_ids[np.frombuffer(b"".join(batch), np.uint8)]})
            rows = self._query(CONTRACT, letters=letters).fetchnumpy()
            ids, ends = np.asarray(rows["id"], np.int32), np.searchsorted(rows["word"], np.arange(len(batch) + 1)).tolist()
            found += [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        return found

    def _contract_once(self, words: list[bytes]) -> list[np.ndarray]:
        """Like `_contract`, for words of which many are equal."""
        place = {word: i for i, word in enumerate(dict.fromkeys(words))}
        found = self._contract(list(place))
        return [found[place[word]] for word in words]

    def _contract_long(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of words of any length, encoded in parts.

        Tokens are a word's encoding exactly if every two neighbours, taken alone, encode to themselves: the first
        merge across a border would also happen there. So where two neighbours do not, the tokens around them are
        encoded again together, and ever more of them, until all borders hold.
        """
        parts = [(i, word[at : at + PART]) for i, word in enumerate(words) for at in range(0, len(word), PART)]
        pieces, owners = self._contract_once([part for _, part in parts]), [i for i, _ in parts]
        reach = 4
        while True:
            ids, sizes = np.concatenate(pieces), [len(piece) for piece in pieces]
            owner, borders = np.repeat(owners, sizes), np.cumsum(sizes)[:-1]
            borders = borders[owner[borders - 1] == owner[borders]]
            pairs = [self.tokens[a] + self.tokens[b] for a, b in zip(ids[borders - 1].tolist(), ids[borders].tolist(), strict=True)]
            whole = self._contract_once(pairs)
            wrong = [i for i, found in zip(borders.tolist(), whole, strict=True) if found.tolist() != ids[i - 1 : i + 1].tolist()]
            if not wrong:
                return np.split(ids, np.searchsorted(owner, np.arange(1, len(words))))
            spans: list[list[int]] = []
            for i in wrong:
                low, high = np.searchsorted(owner, [owner[i], owner[i] + 1]).tolist()
                low, high = max(low, i - reach), min(high, i + reach)
                if spans and low < spans[-1][1]:
                    spans[-1][1] = high
                else:
                    spans.append([low, high])
            again = self._contract_once([b"".join(self.tokens[t] for t in ids[a:b].tolist()) for a, b in spans])
            # What lies between the spans stays, cut where one word ends and the next begins.
            fresh = {a: (b, piece) for (a, b), piece in zip(spans, again, strict=True)}
            cuts = np.unique([0, len(ids), *np.ravel(spans), *(np.flatnonzero(np.diff(owner)) + 1)]).tolist()
            pieces, owners, at = [], [], 0
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a >= at:
                    at, piece = fresh.get(a, (b, ids[a:b]))
                    pieces.append(piece)
                    owners.append(owner[a])
            reach *= 2

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of new words. A word that is a token itself needs no merging."""
        short: dict[str, bytes] = {}
        long: dict[str, bytes] = {}
        for word in words:
            data = word.encode()
            if data in self.ranks:
                self.known[word] = np.int32(self.ranks[data]).tobytes()
            else:
                (long if len(data) > PART else short)[word] = data
        for some, contract in ((short, self._contract), (long, self._contract_long)):
            if some:
                self.known |= {word: ids.tobytes() for word, ids in zip(some, contract(list(some.values())), strict=True)}

    def encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text."""
        words = [self.pattern.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn({word for some in words for word in some if word not in self.known})
        ids = [b"".join(map(self.known.__getitem__, some)) for some in words]
        offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes that each list of ids spells."""
        sizes = ids.value_lengths().to_numpy()
        flat = ids.flatten().to_numpy()
        if len(flat) and (flat.min() < 0 or flat.max() >= len(self.is_id) or not self.is_id[flat].all()):
            raise ValueError("an id is not in the vocabulary")
        table = pa.table({"text": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), "pos": np.arange(len(flat), dtype=np.int32), "id": flat})
        rows = self._query(JOIN_TOKENS, ids=table).fetchnumpy()
        texts = [b""] * len(sizes)
        for i, letters in zip(rows["text"].tolist(), rows["letters"], strict=True):
            texts[i] = letters.encode("latin-1")
        return texts


@lru_cache(maxsize=1)
def _byte_pairs(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def _slices(sizes: Iterable[int]) -> Iterator[slice]:
    """Consecutive rows of about `SLICE` in size together."""
    first = last = total = 0
    for last, size in enumerate(sizes, 1):
        total += size
        if total >= SLICE:
            yield slice(first, last)
            first, total = last, 0
    if first < last:
        yield slice(first, last)


def encode_documents(docs: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """`docs` with `token_ids` and `n_tokens`, as the vocabulary in `rank_file` encodes each whole `text`.

    Null and empty texts have no ids. There are no special tokens: their names in a text are ordinary text. With
    `decoded`, the ids are decoded at once, into the column of that name (see `decode_documents`). The rank file is
    read once, where this is called. Columns of `docs` with the results' names are replaced.
    """
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _byte_pairs(shared.value)
        for batch in batches:
            parts = [pa.array([], pa.struct({"token_ids": pa.list_(pa.int32()), "decoded": pa.binary()}))]
            for part in _slices(pc.utf8_length(batch.fill_null("")).to_pylist()):
                ids = pairs.encode(batch[part].fill_null("").to_pylist())
                texts = pa.array(pairs.decode(ids) if decoded else [None] * len(ids), pa.binary())
                parts.append(pa.StructArray.from_arrays([ids, texts], ["token_ids", "decoded"]))
            yield pa.concat_arrays(parts)

    coded = docs.withColumn("__coded", encode(F.col("text").cast("string")))
    columns = {"token_ids": F.col("__coded.token_ids"), "n_tokens": F.size("__coded.token_ids").cast("bigint")}
    if decoded:
        columns["decoded"] = F.col("__coded.decoded")
    return coded.withColumns(columns).drop("__coded")


def decode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """`docs` with `decoded`, the bytes that `token_ids` spell; null or empty ids spell none.

    The bytes of whole texts are UTF-8. An id that the vocabulary lacks is an error. A column `decoded` is replaced.
    """
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _byte_pairs(shared.value)
        for batch in batches:
            ids = batch.cast(pa.list_(pa.int32())).fill_null(pa.scalar([], pa.list_(pa.int32())))
            parts = [pairs.decode(ids[part]) for part in _slices(ids.value_lengths().to_pylist())]
            yield pa.array([text for part in parts for text in part], pa.binary())

    return docs.withColumn("decoded", decode(F.col("token_ids").cast("array<int>")))
