"""The corpus operators against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from loyalmix.llm import (
    byte_bpe, encoders, fingerprints, histogram_packing, main_text, packed_output, repeated_passages, repetition,
    simhash, token_lengths, toxicity,
)
from tests.llm.rows import ODD_TEXTS, WORD, corpus, removed_words

SCHEMA = "doc_id long, text string"
CLASHING = ["n_words", "fingerprint", "length", "hash", "start", "n", "repeated", "label"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(corpus(), SCHEMA)
    return rows.withColumns({c: F.lit("other") for c in CLASHING}).repartition(5)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def _sorted(rows):
    return sorted(rows, key=lambda r: json.dumps(r, default=str))


def _shingles(text, n):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_fingerprints_estimate_overlap(spark):
    a, b = (" ".join(f"w{i}" for i in range(lo, lo + 400)) for lo in (0, 100))
    df = spark.createDataFrame([(a, b, "x y", None)], "a string, b string, short string, none string")
    for c in df.columns:
        df = fingerprints.with_fingerprint(df, c, f"{c}_f")
    f = {c: F.col(f"{c}_f") for c in "a b short none".split()}
    r = df.select(
        fingerprints.resemblance(f["a"], f["b"]), fingerprints.containment(f["a"], f["b"]), fingerprints.distinct_shingles(f["a"]),
        fingerprints.resemblance(f["none"], f["none"]), fingerprints.resemblance(f["none"], f["a"]), F.size(f["short"]),
    ).first()
    assert r[0] == pytest.approx(296 / 496, abs=0.15)
    assert r[1] == pytest.approx(296 / 396, abs=0.2)
    assert r[2] == pytest.approx(396, rel=0.3)
    assert tuple(r[3:]) == (1.0, 0.0, 1)


def test_fingerprints_merge_across_parts(spark):
    parts = spark.createDataFrame([(1, f"a{i} b{i} c{i} d{i} e{i}") for i in range(300)], "g int, text string")
    merged = fingerprints.merge_by(fingerprints.with_fingerprint(parts, "text", "f"), ["g"], "f", size=50).first().f
    every = fingerprints.with_fingerprint(parts, "text", "f").select(F.explode("f")).collect()
    assert merged == sorted({r[0] for r in every})[:50]


def test_next_document_wraps_and_orders(documents):
    got = fingerprints.with_next_document(documents.select("doc_id", "text"), "doc_id", {"next": "text"}).collect()
    order = sorted(corpus(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    want = [(i, t, order[(k + 1) % len(order)][1]) for k, (i, t) in enumerate(order)]
    assert _sorted(map(tuple, got)) == _sorted(want)


def test_next_document_of_none(empty):
    assert fingerprints.with_next_document(empty.select("doc_id", "text"), "doc_id", {"next": "text"}).count() == 0


def test_bpe_equals_the_libraries_and_decodes(documents):
    ranks = encoders.read_ranks(encoders.rank_path())
    library = tiktoken.Encoding("t", pat_str=encoders.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    rows = documents.select("text", byte_bpe.encode(F.col("text")).alias("ids")).select("*", byte_bpe.decode(F.col("ids")).alias("back"))
    for r in rows.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == library.encode_ordinary(r.text or "") == other.encode(r.text or "", add_special_tokens=False).ids
        assert bytes(r.back) == (r.text or "").encode()


def test_cached_words_encode_like_whole_texts():
    rnd = random.Random(5)
    parts = ["a", "  ", "\n", " ", "é", "'s", "don't", "12", "!!", "　", "\xa0", "日本", "\t", "\x1c", "\x85", "The"]
    encode = encoders.text_encoder(encoders.rank_path())
    own = byte_bpe.encoder(encoders.rank_path()).encode
    for _ in range(2000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 20)))
        assert encode(text) == encode._encode(text) == own(text)


# Made up for the test.
PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Top</header><nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">Cookies</div>
<article><h1>Title &amp; more</h1><p>First  <b>bold</b> text<br>next<p>Second &lt;p&gt;<aside>Side</aside>
<form><input>Send</form><ul><li>One<li>Two</ul></article><div id="comments"><p>Nice!</div><footer>&copy;</footer>"""


def test_main_text_of_an_article():
    assert main_text._text([PAGE], [None])[0] == "Title & more\nFirst bold text next\nSecond <p>\nOne\nTwo"


def test_main_text_inside_forms_and_marked_wrappers():
    story = "<h1>Title</h1><p>A story of some length, told in a few plain words.</p>"
    around = "<div class='sidebar'>Other stories</div><div id='comments'><article class='comment'>" + "Nice! " * 50 + "</article></div>"
    forms = ["<form id='aspnetForm' action='.'>{}</form>", "<div role='form'>{}</div>"]
    classes = ["content has-sidebar", "no-sidebar", "sticky-footer", "elementor-widget", "comments-open"]
    for wrapper in forms + [f"<div class='{c}'>{{}}</div>" for c in classes]:
        for inner in (story, f"<article>{story}</article>", f"<main>{story}</main>"):
            for page in (wrapper.format(inner + around), wrapper.format(inner) + around):
                got = main_text._text([f"<body>{page}<form>Search</form></body>"], [None])[0]
                assert got == "Title\nA story of some length, told in a few plain words.", page
    parts = "".join(f"<div class='elementor-widget'><p>Part {i}</p></div>" for i in range(4))
    assert main_text._text([parts + "<div class='widget'>Tags</div>"], [None])[0] == "Part 0\nPart 1\nPart 2\nPart 3"
    short = "<div class='promo'><article>Short story</article></div><div>A long line about the company</div>"
    assert main_text._text([short], [None])[0] == "Short story\nA long line about the company"
    for name in ("ad", "footer"):
        short = f"<div class='{name}'>A long line about something else</div><article><h1>Short story</h1></article>"
        assert main_text._text([short], [None])[0] == "Short story"


def test_main_text_cuts_what_a_site_repeats(spark):
    page = lambda i: f"<body><div><p>Welcome to our site</p></div><section><p>Story {i} of {i * 7}</p></section></body>"
    rows = [(i, "http://A.example/x", page(i)) for i in range(20)] + [
        (50, "http://b.example/", page(1)), (51, None, None), (52, "odd", ""), (53, "http://b.example/", "plain < text"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert all(got[i] == f"Story {i} of {i * 7}" for i in range(20))
    assert got[50] == "Welcome to our site\nStory 1 of 7"  # one page shows no pattern
    assert (got[51], got[52], got[53]) == ("", "", "plain < text")
    assert main_text.extract(pages.limit(0)).count() == 0


def test_main_text_sees_what_repeats_beside_names_of_each_page(spark):
    page = "<body><div class='post-{0} entry' id='post-{0}'><p class='lead'>Welcome to our site</p><p>Story {0} of {1}</p></div></body>"
    rows = [(i, "http://a.example/", page.format(i, i * 7)) for i in range(20)]
    got = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in got} == {(i, f"Story {i} of {i * 7}") for i in range(20)}


def test_main_text_counts_copies_of_a_page_once(spark):
    page = lambda i, ad: f"<body><nav>{ad}</nav><div><p>Story {i} of {i * 7}</p></div></body>"
    rows = [(0, "http://a.example/", page(0, i)) for i in range(5)]  # nothing but copies
    rows += [(1, "http://b.example/", page(1, i)) for i in range(100)] + [(i, "http://b.example/", page(i, i)) for i in range(2, 12)]
    box = "<body><section>Welcome</section>{}</body>"
    rows += [(i, "http://c.example/", box.format(f"<div>Story {i} of {i * 7}</div>")) for i in range(20, 30)]
    rows += [(30, "http://c.example/", box.format(""))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {(r.page_id, r.text) for r in main_text.extract(pages).collect()}
    assert got == {(i, f"Story {i} of {i * 7}") for i in (*range(12), *range(20, 30))} | {(30, "Welcome")}


def test_main_text_cuts_what_repeats_inside_articles(spark):
    box = "<main><div class='intro'>Welcome to our site</div><p>Story {} of {}</p></main>"
    cards = "<div><p>Story {} of {}, told at length</p></div><article>Next</article>"
    rows = [(i, f"http://{host}.example/", html.format(i, i * 7)) for host, html in (("a", box), ("b", cards)) for i in range(10)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {(r.url, r.page_id): r.text for r in main_text.extract(pages).collect()}
    assert all(got["http://a.example/", i] == f"Story {i} of {i * 7}" for i in range(10))
    assert all(got["http://b.example/", i] == f"Story {i} of {i * 7}, told at length" for i in range(10))


def test_repetition_counts(documents):
    for r in documents.select("text", repetition.repetition(F.col("text")).alias("r")).collect():
        text, got = r.text or "", r.r
        words = WORD.findall(text)
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        again = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert tuple(got)[:6] == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again), failed
        )
        assert not (failed and got.kept)


def test_repetition_shares_equal_a_plain_count():
    rnd = random.Random(3)
    texts = [t for _, t in corpus()] + [" ".join(rnd.choices(["a", "bé", "ccc", "dddd"], k=n)) for n in range(3, 90)]
    for text in texts:
        got, words = repetition.measure(text), WORD.findall(text or "")
        chars = max(1, sum(map(len, words)))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        again = sum(sum(map(len, WORD.findall(x))) for i, x in enumerate(lines) if x in lines[:i])
        common, repeated = [], []
        for n in range(2, 11):
            windows = defaultdict(list)
            for i in range(len(words) - n + 1):
                windows[tuple(words[i : i + n])].append(i)
            if n < 5:
                common.append(max((len(at) * sum(map(len, gram)) for gram, at in windows.items() if len(at) > 2), default=0) / chars)
            else:
                inside = {j for at in windows.values() for i in at[1:] for j in range(i, i + n)}
                repeated.append(sum(len(words[j]) for j in inside) / chars)
        assert (got.line_share, got.common_shares, got.ngram_shares) == (again / chars, common, repeated)
        limits = zip([again / chars, *common, *repeated], [0.2, 0.2, 0.18, 0.16, 0.15, 0.14, 0.13, 0.12, 0.11, 0.1])
        assert got.kept == (not got.base_failed and all(share <= limit for share, limit in limits))


def test_a_text_of_one_short_phrase_is_rejected():
    rnd = random.Random(2)
    words = [f"w{rnd.randrange(10**6)}" for _ in range(60)]
    assert repetition.measure(" ".join(words)).kept
    refrain = " ".join(f"{w} again and again" if i % 4 == 0 else w for i, w in enumerate(words))  # no five words repeat
    got = repetition.measure(refrain)
    assert not got.base_failed and not got.kept


def test_repeated_lines_are_rejected():
    rnd = random.Random(1)
    text = lambda: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(4))
    line, other = text(), [text() for _ in range(6)]
    assert repetition.measure("\n".join(other)).kept
    assert not repetition.measure("\n".join(x for o in other for x in (line, o))).kept


def test_context_limits(spark, documents):
    lengths = [3, 3, 5, 9000, 5, 3, 0, 70_000]
    got = token_lengths.context_limits(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in got.collect():
        at = r.context_limit
        assert r.documents == lengths.count(at)
        assert r.documents_within == sum(n <= at for n in lengths)
        assert r.tokens_kept == sum(min(n, at) for n in lengths)
        assert r.tokens_lost == sum(lengths) - r.tokens_kept
    for limit in (0, 4, 100, 10**6):
        assert token_lengths.kept_tokens(got, limit).first()[0] == sum(min(n, limit) for n in lengths)
    assert token_lengths.quantile(got, 0.5).first()[0] == 3
    assert token_lengths.context_limits(documents.limit(0).select(token_lengths.encoded_length(F.col("text")).alias("n_tokens"))).count() == 0


def _ids(text):
    return encoders.text_encoder(encoders.rank_path())(text) + encoders.little_endian([1])


def test_histogram_packing_places_every_token_once(documents):
    size = 64
    pieces = documents.select("doc_id", "text", F.explode(histogram_packing.token_pieces(F.col("text"), size=size)).alias("p"))
    rows = histogram_packing.pack(pieces.select("doc_id", "text", "p.*"), size=size).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = _ids(r.text)
        assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) and r.doc_tokens == len(ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[(r.doc_id, r.text)].append((r.start, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert sorted(sequences) == list(range(len(sequences)))
    times = defaultdict(int)
    for row in corpus():
        times[row] += 1
    for row, n in times.items():
        whole = len(_ids(row[1])) // 4
        assert sorted(texts[row]) == sorted([(i, min(size, whole - i)) for i in range(0, whole, size)] * n)
    tokens = sum(r.length for r in rows)
    assert tokens > 0.97 * size * len(sequences)
    assert histogram_packing.pack(pieces.select("doc_id", "p.*").limit(0)).count() == 0


def test_packed_rows_hold_every_document(documents, empty):
    size = 256
    found = defaultdict(list)
    for r in packed_output.packed_rows(documents, size=size, block=20_000).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == size and r.cumulative_lengths[-1] == r.n_tokens
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cumulative_lengths, r.cumulative_lengths[1:]):
            found[doc].append((start, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    want = defaultdict(list)
    for doc, text in corpus():
        ids = np.frombuffer(_ids(text), "<u4").tolist()
        want[doc] += [(i, ids[i : i + size]) for i in range(0, len(ids), size)]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    assert packed_output.packed_rows(empty).count() == 0


def test_best_fit_takes_the_tightest_row():
    assert packed_output.best_fit([6, 5, 4, 5, 10], 10) == [[4], [0, 2], [1, 3]]


def _simhash(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, most=2):
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= most:
                parent[root(a)] = root(b)
    return {p: root(p) for p in parent}


def test_simhash_groups(documents, empty):
    rows = corpus()
    roots = _components({_simhash(t) for _, t in rows})
    lowest = {}
    for i, t in rows:
        if i is not None:
            r = roots[_simhash(t)]
            lowest[r] = min(i, lowest.get(r, i))
    got = simhash.near_duplicates(documents).collect()
    want = [(i, _simhash(t), lowest.get(roots[_simhash(t)])) for i, t in rows]
    assert _sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == _sorted(want)
    kept = simhash.one_per_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(roots.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_close_pairs_connect_chains(spark):
    rnd = random.Random(2)
    prints = set()
    for _ in range(12):
        p = rnd.getrandbits(64)
        for _ in range(rnd.randint(1, 12)):
            prints.add(p)
            p ^= 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    edges = simhash.close_pairs(spark.createDataFrame(signed, "fingerprint long"))
    found = {r.src: r.dst for r in simhash.component_roots(edges).collect()}
    groups = {p % 2**64: found.get(p, p) for p, in signed}
    roots = _components(prints)
    assert len(set(groups.values())) == len(set(roots.values())) == len({(groups[p], roots[p]) for p in prints})


@pytest.mark.parametrize(("window", "shortest"), [(35, None), (35, 9), (6, None), (1, None)])
def test_repeated_passages_are_removed(documents, window, shortest):
    texts = [t for _, t in corpus()]
    want = [(i, n, n - len(kept), kept) for (i, _), (n, kept) in zip(corpus(), removed_words(texts, window))]
    got = repeated_passages.remove_repeated(documents, window=window, shortest=shortest).collect()
    assert _sorted((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got) == _sorted(want)


def test_the_rest_of_a_text_keeps_its_white_space():
    assert repeated_passages.without("a\tb  c d\ne ", np.array([2]), 2) == ("a\tb  e ", 5, 2)
    assert repeated_passages.without("a\tb  c d\n", np.array([2]), 2) == ("a\tb", 4, 2)


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults among made-up words; half of the held-out ones are misspelt.
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("aeiounrstl", k=rnd.randint(3, 8)))

    def text(toxic, insults):
        return " ".join(rnd.choice(insults) if toxic and rnd.random() < 0.05 else word() for _ in range(120))

    rows = [(i, text(i % 4 == 0, ["blockheadish", "vileworm"]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(1, None, None), (None, "x", 1), (2, "y", 7)], table.schema)
    model = toxicity.fit(table.select("doc_id", "text"), table.drop("text").unionByName(odd.drop("text")))
    fresh = [(text(i % 2 == 0, ["blockheadish", "blockheaddish", "vilewormm"]), i % 2 == 0) for i in range(100)]
    new = spark.createDataFrame(fresh + [(t, None) for t in ODD_TEXTS], "text string, toxic boolean")
    got = new.select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == r.toxic for r in got if r.toxic is not None) >= 90


def test_toxicity_without_labels(spark, documents):
    model = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score("anything", model, toxicity.WordPulls(model)) < 0.01


def test_toxicity_learns_a_repeated_key_once(spark):
    """The texts are made up; one document is there 500 times, and once more with another text."""
    rows = [(i, f"fine calm words {i}" if i % 2 else f"vile nasty words {i}") for i in range(40)]
    schema = "doc_id long, text string"
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, toxic int")
    once = toxicity.fit(spark.createDataFrame(rows, schema), labels)
    repeated = [rows[3]] * 500 + [(3, "zzz sorts last")]
    assert toxicity.fit(spark.createDataFrame(rows + repeated, schema), labels) == once
