"""Rearranged texts hold the same lines and come back exactly."""

from hashlib import sha256

from pyspark.sql import functions as F

from visitflow.llm.fill_in_middle import fill_in_middle, restored

# Made up for the test: odd texts and ids.
TEXTS = [None, "", "one line", "a\nb\nc\n", "\n\n\n", "a\r\nb\n\nlast", "uses <S> itself\nx", "日本語\n😀 é\n", "x" * 200_000, "line\n" * 50_000, " ", "  \x85\n\x0b"]


def plain_python(text, doc_id):
    """The rule restated: count lines by walking the text, cut by line number."""
    text = text or ""
    lines, start = [], 0
    for i, letter in enumerate(text):
        if letter == "\n":
            lines.append(text[start : i + 1])
            start = i + 1
    if start < len(text):
        lines.append(text[start:])
    hexes = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(hexes[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(lines)
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_python_and_comes_back(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 8)] + [(3, "a\nb\nc\n"), (None, "a\nb\nc\n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    made = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    for row in made:
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == plain_python(row.text, row.doc_id)
        assert row.back == (row.text or "")
    assert {row.form for row in made} == {"plain", "psm", "spm"}


def test_shares_and_extra_columns(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "'a\nb\nc' as text", "'mine' as form", "id as other")
    forms = {row.form: row["count"] for row in fill_in_middle(docs, share=30, suffix_first=20).groupBy("form").count().collect()}
    assert sum(forms.values()) == 2000
    assert 0.25 < 1 - forms["plain"] / 2000 < 0.35
    assert 0.12 < forms["spm"] / (forms["spm"] + forms["psm"]) < 0.28
    assert fill_in_middle(docs).columns.count("form") == 1 and "other" in fill_in_middle(docs).columns


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
