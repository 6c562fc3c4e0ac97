"""Chat, encoding, page, archive and vector operators on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import chat, language, main_text, pieces, vectors, warc


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


def test_chats_read_back_as_they_were(spark):
    # Made-up turns: control strings, text that looks escaped, one very long turn, missing values, a repeated row.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\|x <<SYS>>", "word " * 3000, None, "", "a\nb", "<s>user\nhi</s>\n"]
    rows = [(c, t, ("system" if t == 0 else ("user", "assistant")[t % 2]), texts[(c + t) % 7]) for c in range(7) for t in range(12)]
    rows += [(50, 1, None, "x"), (50, 2, "od%d\nrole", "y"), (None, 0, "assistant", "z"), rows[5]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_chats(turns, budget=200, history=50)
    assert windows.where("window > 0 and repeated > 0").count() > 0
    groups: dict = {}
    for c, t, role, text in rows:
        groups.setdefault(c, []).append((t, role or "", text or ""))
    back: dict = {}
    for r in chat.read_chats(windows).orderBy("window", "place").collect():
        back.setdefault(r.conv_id, []).append((r.role, r.text, r.learned))
    for c, turns_of in groups.items():
        want = [(role, text, text if role == "assistant" else None) for _, role, text in sorted(turns_of)]
        assert back[c] == want
    for r in chat.digest_chats(turns).collect():
        text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(groups[r.conv_id]))
        assert r.turns_sha256 == hashlib.sha256(text.encode()).hexdigest() and r.n_turns == len(groups[r.conv_id])
        learned = "".join(text for _, role, text in sorted(groups[r.conv_id]) if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_chat_windows_keep_to_counted_tokens(spark):
    # Made-up turns whose token counts have nothing to do with their lengths; Chinese text without a count.
    rng = random.Random(8)
    counted = [(1, t, ("user", "assistant")[t % 2], f"turn {t}", rng.randrange(1, 30)) for t in range(200)]
    plain = [(2, t, ("user", "assistant")[t % 2], "汉字" * rng.randrange(1, 12), None) for t in range(200)]
    turns = spark.createDataFrame(counted + plain, "conv_id long, turn long, role string, text string, n int")
    windows = chat.format_chats(turns, budget=200, history=50, tokens="n")
    size = {f"turn {t}": n for _, t, _, _, n in counted}
    held: dict = {}
    for r in chat.read_chats(windows).collect():
        held[r.conv_id, r.window] = held.get((r.conv_id, r.window), 0) + size.get(r.text, len(r.text))
    assert max(held.values()) <= 150 and len(held) > 20


def test_encoding_in_chunks_is_as_good_as_whole(spark, vocabulary):
    rng = random.Random(3)
    letters = "".join(rng.choice("aeinrst") for _ in range(3000))
    mixed = "".join(rng.choice(["the ", "ing", "été ", "日本", "\n", "  ", "▁", "☃"]) for _ in range(1500))
    df = spark.createDataFrame([(1, letters), (2, mixed), (3, ""), (4, None), (5, " ")], "doc_id long, text string")
    whole = {r.row.doc_id: r.pieces for r in pieces.encode_texts(df, vocabulary).collect()}
    parts = pieces.encode_texts(df, vocabulary, chunk=100)
    scores = {k: score for k, score in vocabulary.pieces.values()}
    total = lambda ids: sum(scores.get(k, vocabulary.byte_score) for k in ids)
    for r in parts.withColumn("back", pieces.decode_pieces(F.col("pieces"), vocabulary)).collect():
        assert r.back == r.row.text
        if r.pieces:
            assert total(r.pieces) == pytest.approx(total(whole[r.row.doc_id]))
    assert whole[3] == [] and whole[4] is None


def test_best_pieces_equal_every_segmentation(vocabulary):
    def best(part: bytes) -> float:
        ways = [vocabulary.byte_score + best(part[1:])] if part else [0.0]
        return max(ways + [vocabulary.pieces[part[:k]][1] + best(part[k:]) for k in range(1, len(part) + 1) if part[:k] in vocabulary.pieces])

    scores = {k: score for k, score in vocabulary.pieces.values()}
    for text in (" thing", " aaaa", "zürich", " the\n", "été"):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, upto = vocabulary.encode(data, np.array([0, len(data)]))
        assert upto.tolist() == [0, len(ids)]
        assert sum(scores.get(k, vocabulary.byte_score) for k in ids.tolist()) == pytest.approx(best(text.encode()))


def test_main_text_leaves_boilerplate_out(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><nav>Menu</nav>
      <div id="cookie-notice">We use cookies. Please accept them all.</div><article><h1>A &amp; B</h1><p>One<b>two</b> &eacute;
      three.<br>Four <script>var x = "<p>no</p>";</script><div class="ad">Buy this now.</div><p>Five</article>
      <section class="comments"><p>I do not agree with any of this.</p></section><form>Mail</form><footer>c</footer></body>"""
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>only a menu</nav>"), (5, "plain words, and a full sentence.")], "k int, html string")
    got = {r.k: r.text for r in df.select("k", main_text.main_text(F.col("html")).alias("text")).collect()}
    assert got == {1: "A & B Onetwo é three. Four Five", 2: "", 3: "", 4: "", 5: "plain words, and a full sentence."}


def test_names_made_from_titles_keep_their_text():
    long = "The second part of the report says at length what was found and why it matters to the readers. " * 4
    page = f"""<body><nav>Menu</nav><article><h1>Report</h1><p>{long}</p><section id="search-methods"><h2 id="search">Search</h2><p>We looked.</p>
      </section><h2 id="related-work">Related work</h2><p>Others did.</p><div class="notice">{long}</div><p>{long}</p>
      <div class="ad">{long}</div><p>{long}</p><div class="comments"><p>{long}</p><p>{long}</p></div></article></body>"""
    text = " ".join(long.split())
    assert main_text.extract(page) == f"Report {text} Search We looked. Related work Others did. {text} {text}"
    page = '<div class="site-header">Name</div><div class="content with-sidebar"><p>One short line.</p><div class="sidebar-left">Other pages.</div></div>'
    assert main_text.extract(page) == "One short line."


@pytest.mark.parametrize(
    "name", ["comments", "sidebar", "notice", "footer", "menu", "newsletter", "related", "social", "header", "promo", "site-footer", "comment-list"]
)
def test_named_boilerplate_goes_however_long_it_is(name):
    # Made-up paragraphs; the one in the named element is as long as the article's own.
    own, other = ("The article goes on about its subject, in full sentences. " * 8).strip(), ("People said many other things here. " * 20).strip()
    page = f'<article><p>{own}</p><div class="{name}"><div class="content"><p>{other}</p></div></div><p>{own}</p></article>'
    assert main_text.extract(page) == f"{own} {own}"


def test_comments_that_are_articles_go():
    long = ("I have something to say about this as well. " * 10).strip()
    page = f'<main><p>{long}</p><section id="comments"><article><p>{long}</p></article></section><article class="comment"><p>{long}</p></article></main>'
    assert main_text.extract(page) == long


def test_short_plain_page_keeps_its_text():
    assert main_text.extract("<h1>Hello world</h1><p>Good news today</p>") == "Hello world Good news today"
    assert main_text.extract('<ul><li><a href="/">Home</a></li></ul><h1>Hello world</h1><p>Good news today</p>') == "Hello world Good news today"


@pytest.mark.parametrize("start", ["<body>", "", "<div>", "<noscript><p>Off</p></noscript><body>", "<p>"])
def test_head_ends_without_its_end_tag(start):
    page = f"<!doctype html><html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>\n{start}A page without an end of its head."
    assert main_text.extract(page) == "A page without an end of its head."


def test_formulas_are_text():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2 in TeX</annotation></semantics></math>"
    assert main_text.extract(f"<article><p>It holds for {formula} only.</p></article>") == "It holds for x=2 only."


def test_minimum_cut_equals_every_labelling():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randint(1, 8)
        scores, parents = [rng.uniform(-2, 2) for _ in range(n)], [rng.randint(0, 2) for _ in range(n)]
        edges, last = [], {}
        for k, parent in enumerate(parents):
            edges += [(k - 1, k, main_text.NEIGHBOURS)] if k else []
            edges += [(last[parent], k, main_text.SIBLINGS)] if parent in last else []
            last[parent] = k

        def cost(side):
            return sum(max(s, 0) if not keep else max(-s, 0) for s, keep in zip(scores, side)) + sum(w for a, b, w in edges if side[a] != side[b])

        least = min(cost([bool(bits >> k & 1) for k in range(n)]) for bits in range(2**n))
        assert cost(main_text.content_blocks(scores, parents)) == pytest.approx(least)


def test_archives_read_back_in_small_ranges(spark, tmp_path):
    rng = random.Random(2)
    noise = ["".join(chr(rng.randrange(32, 0x2FFF)) for _ in range(3000)) for _ in range(30)]
    rows = [(k, f"http://a/{k} b", noise[k % 30]) for k in range(90)] + [(200, None, None), (201, "u", "short"), (202, "u", "short"), (None, "u", "n" * 200)]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), str(tmp_path / "a"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = {r.page_id: r for r in warc.read_records(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        revisits = page_id is not None and 30 <= page_id < 90
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", page_id % 30) if revisits else ("response", None))
        assert r.payload == (None if revisits else payload)


def test_archives_named_gz_are_read_in_ranges(spark, tmp_path):
    rng = random.Random(5)
    pages = [(k, "u", "".join(chr(rng.randrange(32, 0x2FFF)) for _ in range(2000))) for k in range(60)]
    members = [warc._member("2024-01-01T00:00:00Z", k, url, html.encode(), "", None) for k, url, html in pages]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = warc.read_records(spark, str(tmp_path / "a.warc.gz")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.page_id, r.url, r.payload.decode()) for r in found) == pages
    assert len({r.task for r in found}) > 5


def test_archive_without_members_is_an_error(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    with pytest.raises(Exception, match="does not consist of gzip members"):
        warc.read_records(spark, str(tmp_path / "a.warc")).collect()


def test_members_cut_by_chance_bytes_are_joined():
    import zlib

    packer = zlib.compressobj(0, zlib.DEFLATED, 31)  # stored as it is, so that the three bytes appear inside
    text = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\n\r\n\r\n" + warc._MAGIC + b"xx\r\n\r\n"
    member = packer.compress(text) + packer.flush()
    members = warc._Members()
    done = [members.add(piece) for piece in [b"orphan", *member.split(warc._MAGIC)[1:]]]
    assert done[-1] == ([b"orphan"], text) and done[1] == ([], None)


def test_vector_components_equal_all_pairs(spark):
    rng = np.random.RandomState(4)
    base = rng.standard_normal((40, 16))
    near = base[rng.randint(0, 12, 160)] + rng.standard_normal((160, 16)) * 0.12
    values = [v.astype(np.float32).tolist() for v in [*base, *near, *near[:20]]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] + [0.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, v, 1) for k, v in enumerate(values + odd)]
    got = {r.vec_id: r for r in vectors.vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int"), recall=0.999999).collect()}
    x = np.array(values)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    root = np.arange(len(x))
    while True:
        new = np.array([root[row].min() for row in near])
        if (new == root).all():
            break
        root = new
    for k in range(len(x)):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (near[k].sum() - 1, root[k], root[k] == k)
    n = len(values)
    assert [got[n + k].n_links for k in range(8)] == [0] * 6 + [1, 1] and got[n + 7].component_id == n + 6


def test_language_uses_all_evidence(spark):
    words = {"en": "the of and that is", "de": "der die und das ist"}
    docs = spark.createDataFrame([(text * 5, lang) for lang, text in words.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    page = lambda lang, text: f'<html lang="{lang}"><body><article><p>{text}.</p></article></body></html>'
    rows = [(k, f"http://{lang}{k % 3}.example.{'de' if lang == 'de' else 'org'}/", page(lang, words[lang])) for k, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, "http://x.example.org/", page("en", words["de"] * 3)), (101, "http://de1.example.de/", page("de", "")), (102, None, None)]
    found = language.identify_language(spark.createDataFrame(rows, "page_id long, url string, html string"), docs)
    got = {r.page_id: r.lang for r in found.collect()}
    assert all(got[k] == ("en", "de")[k % 2] for k in range(40))
    assert got[100] == "de" and got[101] == "de" and got[102] in ("en", "de")
    assert language.identify_language(found.select("page_id", "url", F.lit("").alias("html")), docs.limit(0)).where("lang is not null").count() == 0


def test_empty_tables_give_empty_results(spark, vocabulary):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert pieces.encode_texts(docs, vocabulary).count() == 0
    assert vectors.vector_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert language.identify_language(pages, docs).count() == 0
    assert chat.digest_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
