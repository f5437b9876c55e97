"""Fill-in-the-middle documents: a stretch of lines moves behind what follows it.

A model that reads the prefix and the suffix first learns to write what stands between them. A text is matched
once, as repetitions of one line; the match keeps where every repetition ended, which gives the number of lines and
every place where the text may be cut. Which lines move depends on the seed and the document's id alone, so a rerun
gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its end, or the last one without.
LINES = regex.compile(r"([^\n]*\n|[^\n]+)*")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Forms of an output: untouched, prefix first, suffix first.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

FIELDS = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def rearranged(text: str, doc_id: str, share: int, suffix_first: int, seed: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, length of prefix and middle in characters, and output of one text."""
    ends = [0, *LINES.fullmatch(text).ends(1)]
    n = len(ends) - 1
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, other, moves, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or moves % 100 >= share:
        return n, PLAIN, None, None, text
    first, last = sorted((ends[one % (n + 1)], ends[other % (n + 1)]))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:last], SUFFIX + text[last:]
    if order % 100 < suffix_first:
        return n, SUFFIX_FIRST, first, last - first, suffix + prefix + middle
    return n, PREFIX_FIRST, first, last - first, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, share: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """`docs` with `output`, the text to train on, and how it was made: `n`, `form`, `prefix_chars`, `middle_chars`.

    Of 100 documents about `share` are rearranged, and of 100 of those about `suffix_first` begin with the suffix. The
    others, and texts that are empty or hold a marker already, stay as they are: their form is `plain` and their
    lengths are null. A null text counts as empty, a null `doc_id` as an empty one. `n` is the number of lines.
    Repeated rows get equal results. Columns of `docs` with the results' names are replaced.
    """

    @F.arrow_udf(FIELDS)
    def rearrange(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ids in batches:
            rows = [
                rearranged(text.as_py() or "", doc_id.as_py() or "", share, suffix_first, seed)
                for text, doc_id in zip(texts, ids, strict=True)
            ]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.StructArray.from_arrays(arrays, ["n", "form", "prefix_chars", "middle_chars", "output"])

    made = docs.withColumn("__made", rearrange(F.col("text").cast("string"), F.col("doc_id").cast("string")))
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    return made.withColumns({name: F.col(f"__made.{name}") for name in names}).drop("__made")


def restored(output: Column, form: Column) -> Column:
    """The original text of an output; a null form gives null."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == PLAIN, output)
        .when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
        .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
    )
