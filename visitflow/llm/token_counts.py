"""Token totals by source, language and tokenizer, kept current by signed changes.

Totals are sums, so they never have to be recounted: an added document adds its tokens, a deleted one takes them
away, and a revised one does both. Each batch of changes is summed into a few rows and published in one step under
its name; publishing it again, after a stop or by mistake, changes nothing.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm.byte_pairs import WORDS, BytePairs
from visitflow.sources.commits import Commits

#: White space so long that the pattern matching of `tiktoken` may give up on it; such texts are encoded otherwise.
LONG_BLANK = re.compile(r"\s{10000}")
KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


@lru_cache(maxsize=1)
def _byte_pairs(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """`doc_id`, `source`, `lang`, `tokenizer` and `tokens` of each document.

    `tokenizer` is the file's name and a digest of its content, so versions of a file stay apart. A null text has no
    tokens. Other columns of `docs` are ignored.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        encoding = _encoding(shared.value)

        def count(text: str) -> int:
            if LONG_BLANK.search(text):
                return len(_byte_pairs(shared.value).encode([text])[0])
            return len(encoding.encode_ordinary(text))

        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    name = F.lit(f"{os.path.basename(rank_file)}@{sha256(ranks).hexdigest()[:12]}").alias("tokenizer")
    return docs.select("doc_id", "source", "lang", name, tokens(F.col("text").cast("string")).alias("tokens"))


def signed_changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """What counts of documents `added` and `removed` do to the totals; a revised document is in both."""
    parts = [
        counts.select(*KEYS, F.lit(sign).cast("bigint").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
        for counts, sign in ((added, 1), (removed, -1))
        if counts is not None
    ]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit(spark: SparkSession, table: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of signed changes to the totals in `table`; false if a batch of that name is already in."""
    commits = Commits(spark, table)
    if batch in commits.published():
        return False
    data = commits.new_folder()
    _summed(changes).write.parquet(f"{table}/{data}")
    return commits.publish(batch, data)


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, over all committed batches.

    Null sources and languages are groups of their own; groups whose documents have all been removed are left out.
    """
    folders = [f"{table}/{data}" for data in Commits(spark, table).published().values()]
    if not folders:
        return spark.createDataFrame([], TOTALS)
    return _summed(spark.read.schema(TOTALS).parquet(*folders)).where("documents != 0 or tokens != 0")
