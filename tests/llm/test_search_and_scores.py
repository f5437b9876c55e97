"""Shared passages, nearest vectors, language model scores, token totals and page text, on small made-up rows."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from visitflow.llm import byte_pairs, jobs, language_model, nearest_vectors, repeated_passages, site_text, token_counts

TEXTS = "doc_id bigint, text string, key string, source string, lang string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None, "en") for i, t in enumerate(texts)], TEXTS)


def passages_by_force(texts):
    words = [(t or "").encode().split() for t in texts]
    seen = defaultdict(set)
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            seen[tuple(w[j : j + 50])].add(i)
    found = set()
    for i, w in enumerate(words):
        inside = {p for j in range(len(w) - 49) if len(seen[tuple(w[j : j + 50])]) > 1 for p in range(j, j + 50)}
        begins = [p for p in sorted(inside) if p - 1 not in inside]
        found |= {(i, p, next(q for q in range(p, len(w) + 1) if q not in inside)) for p in begins}
    return found


def test_repeated_passages(spark):
    rng = np.random.default_rng(2)
    own = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    shared = [own(50), own(49), own(300)]
    texts = [own(80) + " " + s + " " + own(30 + i) for i in range(4) for s in shared] + [shared[0]] * 600
    texts += [None, "", own(2000), (own(60) + " ") * 3, "short"]
    found = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found} == passages_by_force(texts)
    assert repeated_passages.repeated_passages(documents(spark, ["x"]).limit(0)).count() == 0


def test_passages_around_a_frequent_phrase(spark):
    rng = np.random.default_rng(5)
    own = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    phrase, left, right = own(30), own(12), own(12)
    texts = [f"{own(40)} {phrase} {own(40)}" for _ in range(1500)]
    for i in (100, 900):
        texts[i] = f"{own(40)} {left} {phrase} {right} {own(40)}"
    # These match longer on one side, but not by 50 words in all.
    texts += [f"{own(40)} {left} {phrase} {own(40)}", f"{own(40)} {phrase} {right} {own(40)}"]
    # In one partition, so that the phrase is frequent in a slice of text.
    found = repeated_passages.repeated_passages(documents(spark, texts).coalesce(1)).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found} == passages_by_force(texts) == {(100, 40, 94), (900, 40, 94)}
    assert {r.doc_id: r.kept for r in found} == {100: True, 900: False}
    texts = [f"{own(i % 9)} {left} {phrase} {right} {own(i % 7)}" for i in range(600)]
    found = repeated_passages.repeated_passages(documents(spark, texts).coalesce(1)).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found} == passages_by_force(texts)
    assert [r.doc_id for r in found if r.kept] == [0]


@pytest.mark.parametrize("files", [1, 16])
def test_one_word_less_than_a_passage_is_none_however_many_share_it(spark, files):
    rng = np.random.default_rng(8)
    own = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**12, n))
    shared = own(49)
    docs = documents(spark, [f"{own(20)} {shared} {own(20)}" for _ in range(3200)]).repartition(files)
    assert repeated_passages.repeated_passages(docs).count() == 0
    left = repeated_passages.drop_repeats(docs).select("doc_id", "text")
    assert left.exceptAll(docs.select("doc_id", "text")).count() == 0


def test_one_occurrence_of_each_passage_stays(spark):
    rng = np.random.default_rng(6)
    a, b, c, d, e, shared = (" ".join(f"é{x}" for x in rng.integers(0, 10**6, 60)) for _ in range(6))
    texts = [a, f"{b}\n {shared}  {c}", f"{shared} {d}", f"{e} {shared}", f"{a} {e} {a}", None, ""]
    left = repeated_passages.drop_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in left] == [a, texts[1], d, f"{e} ", "", None, ""]
    many = repeated_passages.drop_repeats(documents(spark, [f"{shared} x{i}" for i in range(600)] + [f"{b} {b}"]).coalesce(1)).orderBy("doc_id").collect()
    assert [r.text for r in many] == [f"{shared} x0", *(f"x{i}" for i in range(1, 600)), f"{b} "]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 24))
    points = [(centres[i % 30] + rng.standard_normal(24) / 3).tolist() for i in range(3000)]
    odd = [None, [0.0] * 24, [None] * 24, [float("nan")] * 24, [1.0, 2.0], *[points[0]] * 200]
    rows = [(i, v, "clash") for i, v in enumerate(points + odd)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    kept = {i: np.array(v) for i, v, _ in rows if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)}
    hits = total = 0
    for query in (q for q in kept if q % 100 == 0):
        exact = sorted((float(np.sqrt(((v - kept[query]) ** 2).sum())), i) for i, v in kept.items() if i != query)[:10]
        mine = found[found.query_id == query].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, 11))
        hits += len({i for _, i in exact} & set(mine.vec_id))
        total += 10
    assert hits / total >= 0.9
    first = found[found.query_id == 0].sort_values("rank")
    assert list(first.vec_id) == list(range(3005, 3015)) and set(first.score) == {0.0}
    assert nearest_vectors.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_language_model_scores(spark):
    texts = ["a b c a b", "a b c d", "b c", "z", None, "", "a b c a b", "q " * 500]
    words, order = [(t or "").split() for t in texts], 3
    grams = [Counter(tuple(w[j : j + n]) for n in range(1, order + 1) for j in range(len(w) - n + 1)) for w in words]
    everything = sum(grams, Counter())
    scored = {r.doc_id: r for r in language_model.score_documents(documents(spark, texts), order, group_chars=20).collect()}
    assert len(scored) == len(texts)
    for i, w in enumerate(words):
        rest, expected = everything - grams[i], 0.0
        for j in range(len(w)):
            n = most = min(order, j + 1)
            while n > 1 and not rest[tuple(w[j - n + 1 : j + 1])]:
                n -= 1
            gram = tuple(w[j - n + 1 : j + 1])
            below = rest[gram[:-1]] if n > 1 else sum(map(len, words)) - len(w)
            expected += (most - n) * math.log(0.4) + math.log(max(1, rest[gram]) / below)
        assert scored[i].log_score == pytest.approx(expected)
        assert scored[i].n_words == len(w) and (scored[i].score is None) == (not w)
    assert language_model.score_documents(documents(spark, ["x"]).limit(0)).count() == 0


def test_scores_use_word_order_beyond_pairs_by_default(spark):
    # Every pair of words of the last two texts occurs elsewhere, but only the first one's triple does.
    texts = ["a b c", "x b d", "a b c", "a b d"]
    scored = {r.doc_id: r.log_score for r in language_model.score_documents(documents(spark, texts)).collect()}
    pairs = {r.doc_id: r.log_score for r in language_model.score_documents(documents(spark, texts), order=2).collect()}
    assert scored[2] - scored[3] > pairs[2] - pairs[3] + 0.5


def test_token_totals_follow_signed_changes(spark, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS)
    table = os.path.join(scratch, "token-totals")
    docs = documents(spark, ["one two three", None, "four"])
    counts = token_counts.count_tokens(docs, ranks)
    revised = token_counts.count_tokens(documents(spark, ["one"]), ranks)
    sums = lambda: [(r.source, r.lang, r.documents, r.tokens) for r in token_counts.totals(spark, table).collect()]
    assert sums() == []
    assert token_counts.commit(spark, table, "load", token_counts.signed_changes(added=counts))
    loaded = sums()
    assert loaded == [(None, "en", 3, counts.agg({"tokens": "sum"}).first()[0])]
    assert not token_counts.commit(spark, table, "load", token_counts.signed_changes(added=counts)) and sums() == loaded
    token_counts.commit(spark, table, "revise", token_counts.signed_changes(revised, counts.where("doc_id = 0")))
    assert sums() == [(None, "en", 3, loaded[0][3] - 2)]
    token_counts.commit(spark, table, "empty", token_counts.signed_changes(removed=counts.where("doc_id > 0").unionByName(revised)))
    assert sums() == []


def test_token_counts_of_long_blanks_and_of_two_tokenizer_versions(spark, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS)
    docs = documents(spark, [" " * 2_000_000, "a" + " " * 30_000 + "b", "a b"])
    counts = [r.tokens for r in token_counts.count_tokens(docs, ranks).orderBy("doc_id").collect()]
    ids = byte_pairs.encode_documents(docs, ranks).orderBy("doc_id").collect()
    assert counts == [r.n_tokens for r in ids] and counts[2] == 2

    # A version of the file without its last token.
    with open(ranks, "rb") as file:
        lines = file.readlines()
    older = os.path.join(scratch, jobs.RANKS)
    with open(older, "wb") as file:
        file.writelines(lines[:-1])
    table = os.path.join(scratch, "two-versions")
    for name, path in (("old", older), ("new", ranks)):
        token_counts.commit(spark, table, name, token_counts.signed_changes(added=token_counts.count_tokens(docs, path)))
    assert [r.documents for r in token_counts.totals(spark, table).collect()] == [3, 3]


def page(body):
    return f"<html><head><title>T</title></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (page("<nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p><b>bold</b>er</article><footer>f</footer>"), "A & B\n\none two three\n\nbolder"),
        (page("<div class='cookie-notice'>ok?</div><div id=main><p>text</p></div><div class=comments><p>first!</p></div>"), "text"),
        (page("<p>a<script>if (a < b) '</p>'</script>b</p><form><label>name</label></form><!-- no > --><aside>x</aside>"), "ab"),
        (page("<article style='overflow:hidden' data-hidden=false><p>see <a href='/hidden-gems'>gems</a> <i title='a hidden b'>now</i></article>"), "see gems now"),
        (page("<h2 id=related-work>Related</h2><section id='search-methods'>how</section><div class='search-methods navy'>what</div>"), "Related\n\nhow\n\nwhat"),
        (page("<article><div class=post-header>T</div><div id=comments-on-x>a</div><figure><pre>code</pre><figcaption>Caption</figcaption></figure></article>"), "T\n\na\n\ncode\n\nCaption"),
        (page("<p>a<svg/>b<math class='x' />c<svg width=5 hidden/>d<svg><text>no</text></svg>e"), "abcde"),
        (page("<div class='site-footer'>f</div><div id='main-nav'>n</div><div class='x share-buttons'>s</div><div class=sign-up-form>u</div><p hidden>h</p><p>text"), "text"),
        (page("<form id=aspnetForm><div>menu</div><article><p>Story</p><form>mail <input></form></article></form><footer>f</footer>"), "Story"),
        (page("<div class='site right-sidebar'><nav>n</nav><article><p>told</p></article><div class=sidebar>s</div></div>"), "told"),
        (page("<form class=page><p>a plain page in a form</p><div class=comments>first! and much more than that, again and again</div></form>"), "a plain page in a form"),
        ('<p title="a"">first</p><p>second</p>', "first\n\nsecond"),
        (page("<div><p>The main text of a page, with much to say about it.</p></div><article>Teaser</article>"), "The main text of a page, with much to say about it.\n\nTeaser"),
        (page("<p>one <ruby>two</ruby> three <picture><img></picture>four <x-y>five</x-y></p>"), "one two three four five"),
        ("plain &lt;text&gt; 1 < 2", "plain <text> 1 < 2"),
        ("<p>open <i>forever", "open forever"),
        ("", ""),
        (None, ""),
    ],
)
def test_main_text(source, text):
    assert site_text.main_text(source, np.zeros(0, np.int64)) == text


def test_site_templates_go_and_quoted_paragraphs_stay(spark):
    rows = [(i, f"https://Example.org/{i}", page(f"<div>Our shop</div><div>story {i}</div>"), "clash") for i in range(20)]
    rows += [(100 + i, "https://b.example/x", page(f"<div>Top</div><article><p>quote</p><p>n{i}</p></article>"), None) for i in range(20)]
    rows += [(200, None, None, None), (201, "not a url", "<p>x", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
    found = {r.page_id: r for r in site_text.extract_text(pages).collect()}
    assert len(found) == len(rows)
    assert [found[i].text for i in (3, 103, 200, 201)] == ["story 3", "quote\n\nn3", "", "x"]
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert site_text.extract_text(pages.limit(0)).count() == 0
    split = {r.page_id: r for r in site_text.extract_text(pages, broadcast_hashes=-1).collect()}
    assert split == found


def test_recurring_headings_of_plain_pages_stay(spark):
    bodies = [f"<div>Our shop</div><div><h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p></div>" for i in range(20)]
    pages = spark.createDataFrame([(i, "https://cook.example/", page(b)) for i, b in enumerate(bodies)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in site_text.extract_text(pages).collect()} == {i: f"Dish {i}\n\nIngredients\n\n{i} eggs" for i in range(20)}


def test_copies_of_a_page_keep_their_text(spark):
    story = "<article><h1>Story</h1><p>told</p></article>"
    bodies = [f"<div class=page><div>Our shop</div>{story}</div>"] * 5 + ["<div><p>plain</p><p>words</p></div>"] * 5
    bodies += [f"<div>Our shop</div><p>other {i}</p>" for i in range(10)]
    rows = [(i, f"https://small.example/{i}", page(b)) for i, b in enumerate(bodies)]
    found = site_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    texts = [r.text for r in found.orderBy("page_id").collect()]
    assert texts == ["Story\n\ntold"] * 5 + ["plain\n\nwords"] * 5 + [f"other {i}" for i in range(10)]


def test_ngram_keys_take_less_than_five_bytes_each():
    hashes = np.random.default_rng(3).integers(0, 1 << 64, 1_000_000, np.uint64)
    keys = np.unique(language_model.ngram_keys([hashes[:500_000], hashes[500_000:]]))
    assert len(keys) == len(hashes)
    assert len(language_model._packed(np.diff(keys, prepend=np.uint64(0)))) < 5 * len(keys)
