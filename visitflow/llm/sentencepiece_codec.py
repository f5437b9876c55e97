"""Encoding and decoding text with a SentencePiece model on the `tokenizers` library.

The model file is a protocol buffer. Its fields are read directly and its parts rebuilt one by one: the
character normaliser, the marker that stands for spaces, the pieces with their scores, and the bytes that spell
unknown characters. Whole batches are then encoded on several threads. Each task first checks that the rebuilt
tokenizer gives the ids of the `sentencepiece` library itself.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from visitflow.llm.words import TextSlice, text_slices

MARKER = "▁"
#: Piece types in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Algorithms in a model file.
UNIGRAM, BPE = 1, 2
#: Words handed to the tokenizer as one unit of work for its threads.
WORDS_AT_ONCE = 1000
#: Texts encoded in one go, to bound a task's memory.
TEXTS_AT_ONCE = 400
#: Texts of each task whose ids are compared with those of the `sentencepiece` library.
COMPARED_TEXTS = 20


@dataclass
class PieceModel:
    """What a model file says: pieces as (text, score, type) by id, and how text is prepared."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    algorithm: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True
    escape_whitespaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message; fixed-width values stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


def parse_model(data: bytes) -> PieceModel:
    """The parts of a model file that decide how text is encoded."""
    model = PieceModel()
    for name, value in _fields(data):
        if name == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif name == 2:
            trainer = dict(_fields(value))
            model.algorithm = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif name == 3:
            spec = dict(_fields(value))
            model.charsmap = spec.get(2, b"")
            model.add_dummy_prefix = bool(spec.get(3, 1))
            model.remove_extra_whitespaces = bool(spec.get(4, 1))
            model.escape_whitespaces = bool(spec.get(5, 1))
    return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """The pairs that join into each piece, best score first, as the pair-merging algorithm expects them."""
    ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = []
    for text, i in ids.items():
        for cut in range(1, len(text)):
            left, right = ids.get(text[:cut]), ids.get(text[cut:])
            if left is not None and right is not None:
                found.append((-pieces[i][1], i, left, right))
    return [(pieces[left][0], pieces[right][0]) for _, _, left, right in sorted(found)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A tokenizer of the `tokenizers` library that gives the model's ids.

    With a unigram model, a text that spells out the name of a byte piece, such as `<0x41>`, gets that piece.
    """
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
    if model.algorithm == UNIGRAM:
        # Control pieces never match text, so they get names that no text has.
        names = [f"\ufffe{i}" if kind == CONTROL else text for i, (text, _, kind) in enumerate(model.pieces)]
        core = models.Unigram([(n, p[1]) for n, p in zip(names, model.pieces, strict=True)], unknown, model.byte_fallback)
    elif model.algorithm == BPE:
        core = models.BPE(
            vocab={text: i for i, (text, _, _) in enumerate(model.pieces)},
            merges=_merges(model.pieces),
            unk_token=None if unknown is None else model.pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
            cache_capacity=0,
        )
    else:
        raise ValueError(f"unsupported SentencePiece algorithm {model.algorithm}")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    space = MARKER if model.escape_whitespaces else " "
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(space))
    if model.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(re.search(f"[^{space}]{space}", text) for text, _, kind in model.pieces if kind == NORMAL):
        # No piece reaches from one word into the next, so words can be encoded alone and their ids remembered.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{space}*[^{space}]+|{space}+"), "isolated")
    own = [AddedToken(text, normalized=False, special=False) for text, _, kind in model.pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
        + ([decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else [])
    )
    return tokenizer


class Codec:
    """Encodes and decodes Arrow columns of text with one model."""

    #: Words whose ids are remembered at once; beyond that all are forgotten and looked up again.
    REMEMBERED = 150_000

    def __init__(self, data: bytes):
        model = parse_model(data)
        self.tokenizer = build_tokenizer(model)
        self.words = Tokenizer(self.tokenizer.model)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        plain = not model.charsmap and not model.remove_extra_whitespaces
        #: Whether ids of a text are those of its words one after the other, each with the spaces before it.
        self.by_word = plain and model.add_dummy_prefix and model.escape_whitespaces and self.tokenizer.pre_tokenizer is not None
        self.by_word &= not any(kind == USER_DEFINED for _, _, kind in model.pieces)
        self.prefixed = model.add_dummy_prefix
        self.spelled = pa.array([_spelled(text, kind) for text, _, kind in model.pieces], pa.large_binary())
        self.known: dict[bytes, int] = {}
        self.learned = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for an empty or null one."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            return pa.array([x.ids if n else [] for x, n in zip(found, pc.binary_length(texts).to_pylist(), strict=True)], pa.list_(pa.int32()))
        space, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        spaced = pc.binary_join_element_wise(space, pc.replace_substring(texts, MARKER, " "), empty)
        parts = [self._encode_words(part) for part in text_slices(pc.if_else(pc.equal(texts, empty), empty, spaced))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def _encode_words(self, part: TextSlice) -> pa.ListArray:
        space = part.data == 32
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[part.offsets[part.offsets < len(space)]] = True
        start = np.flatnonzero(opens)
        bounds = pa.py_buffer(np.r_[start, len(space)].astype(np.int64))
        words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, bounds, pa.py_buffer(np.ascontiguousarray(part.data))])
        words = words.dictionary_encode()
        at = pa.array(self._places(words.dictionary.to_numpy(zero_copy_only=False).tolist()))
        ids = self.learned.take(at.take(words.indices))
        before = ids.offsets.to_numpy()[np.searchsorted(start, part.offsets)] if len(start) else np.zeros(len(part.offsets), np.int32)
        return pa.ListArray.from_arrays(pa.array(before, pa.int32()), ids.flatten() if len(ids) else pa.array([], pa.int32()))

    def _places(self, words: list[bytes]) -> np.ndarray:
        """Where the ids of each word stand in `learned`; new words are encoded first."""
        if len(self.known) > self.REMEMBERED:
            self.known, self.learned = {}, self.learned[:0]
        fresh = [w for w in words if w not in self.known]
        texts = pa.array(fresh, pa.binary()).cast(pa.string())
        texts = pc.replace_substring(texts, " ", MARKER).to_numpy(zero_copy_only=False).tolist()
        groups = [texts[i : i + WORDS_AT_ONCE] for i in range(0, len(texts), WORDS_AT_ONCE)]
        found = self.words.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)
        counts = [np.bincount(x.word_ids, minlength=len(g)) for x, g in zip(found, groups, strict=True)]
        ends = np.cumsum(np.concatenate([[0], *counts]), dtype=np.int32)
        flat = np.concatenate([np.zeros(0, np.int32), *(np.array(x.ids, np.int32) for x in found)])
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
        self.learned = pa.concat_arrays([self.learned, pa.ListArray.from_arrays(ends, flat)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text that each list of ids spells; bytes that are not UTF-8 become the replacement character."""
        pieces = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.spelled.take(ids.values))
        texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
        if self.prefixed:
            texts = pc.replace_substring_regex(texts, r"\A ", "")
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.large_string())

    def check_parity(self, texts: list[str]) -> None:
        """Raise unless the SentencePiece library gives the same ids for every text."""
        for text, ids in zip(texts, self.encode(pa.array(texts, pa.string())).to_pylist(), strict=True):
            if ids != self.original.encode(text):
                raise ValueError(f"token ids differ from the SentencePiece library's for a text that begins {text[:80]!r}")


def _spelled(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)])
    return b"" if kind == CONTROL else text.replace(MARKER, " ").encode()


@lru_cache(maxsize=2)
def _codec(data: bytes) -> Codec:
    return Codec(data)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """`docs` with its texts encoded: `token_ids`, `n_tokens`, and `lossless`, whether the ids decode to the text.

    An empty text, or a null one, has no ids and is lossless. The model file is read once, where this is called,
    and handed to the tasks. Columns of `docs` with these names are replaced.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("token_ids array<int>, lossless boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, compared = _codec(shared.value), False
        for texts in batches:
            if not compared:
                codec.check_parity(texts[:COMPARED_TEXTS].fill_null("").to_pylist())
                compared = True
            parts = []
            for i in range(0, max(1, len(texts)), TEXTS_AT_ONCE):
                some = texts[i : i + TEXTS_AT_ONCE]
                ids = codec.encode(some)
                same = pc.equal(codec.decode(ids), some.fill_null("").cast(pa.large_string()))
                parts.append(pa.StructArray.from_arrays([ids, same], ["token_ids", "lossless"]))
            yield pa.concat_arrays(parts)

    coded = docs.withColumn("__coded", encode(F.col("text").cast("string")))
    return coded.withColumns(
        {"token_ids": F.col("__coded.token_ids"), "n_tokens": F.size("__coded.token_ids"), "lossless": F.col("__coded.lossless")}
    ).drop("__coded")
