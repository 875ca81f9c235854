"""Nearest neighbours, conversations, archives and page texts on small made-up rows."""

import hashlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from retentio.llm import archives, chat, extraction, nearest


def test_neighbours_match_all_products(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 12)).round(1)
    vectors[50:120] = vectors[3]  # many equal vectors, so many ties
    vectors[7] *= 1e6
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(3, vectors[3].tolist(), "x")]
    odd = [(900, None, "x"), (905, [0.0] * 12, "x"), (910, [float("nan")] * 12, "x"), (915, [1.0, None] * 6, "x"), (920, [float("inf")] * 12, "x"), (None, [1.0] * 12, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id string")
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("id") % 5 == 0, k=6).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 300, 5))
    for query, best in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:6]
        assert [best[rank + 1] for rank in range(6)] == [(i, scores[i]) for i in order]
    assert not nearest.nearest_neighbours(table.limit(0), F.col("id") > 0).count()


#: Invented turns, some made of the template's own control strings.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi: there"), (1, 2, "assistant", "\\### user: </turn> ok\\"),
    (2, 0, "assistant", "first"), (2, 1, "user", None), (2, 1, "user", None),
    (3, 0, None, "</turn>\n</turn>"), (3, None, "x: y", "\\\\n"), (3, 2, "a:", "<"),
    (None, 1, "user", "é😀" * 5000), (None, 2, "assistant", ""),
]


def test_conversations_read_back_as_they_were(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, turns string")
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    for conversation in {t[0] for t in TURNS}:
        own = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conversation))
        learned = "".join(t[3] for t in own if t[2] == "assistant")
        row = found[conversation]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row.in_order == (conversation in (1, None))
    assert not chat.format_conversations(table.limit(0)).count()


def test_archives_hold_every_page(spark, scratch):
    rng = np.random.default_rng(6)
    same = "<p>same</p>" * 200
    pages = [(i, f"http://a.example/{i}", f"<p>{' '.join(map(str, rng.integers(0, 99, 300)))}</p>") for i in range(60)]
    pages += [(70, "http://b.example/é \n", same), (75, None, same), (72, "http://c.example/", same), (80, "u", None), (81, "u", ""), (82, "u", "é\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert archives.write_archives(table, scratch) >= 1
    found = {r.record_id.removeprefix("urn:page:"): r for r in archives.read_archives(spark, scratch).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        row, data = found[str(page)], (html or "").encode()
        assert row.problem is None
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page in (70, 72)
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:75") if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == data


def test_dictionary_frame_and_damaged_records():
    one = archives.record("urn:page:1", "u", b"<p>text</p>" * 30, "2024-01-01T00:00:00Z")
    words = zstandard.ZstdCompressionDict(b"<p>text</p>" * 50)
    packed = zstandard.ZstdCompressor(dict_data=words).compress(one)
    held = words.as_bytes()
    data = archives._DICTIONARY_FRAME.to_bytes(4, "little") + len(held).to_bytes(4, "little") + held + packed
    assert list(archives.frames(data)) == [one]
    with pytest.raises(ValueError):
        list(archives.frames(data[:-9]))
    # Deliberately corrupted records.
    assert archives.parse_record(one.replace(b"text", b"test"))["problem"]
    assert archives.parse_record(one[:-5])["problem"]
    assert archives.parse_record(b"no record")["problem"]


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="post-page"><header><p>Site</p></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><header><h1>Head &amp; line</h1></header><p>One<br>two  <b>three</b>
 four<p>Five &#233;&nbsp;six</p><aside>Read more</aside><script>var a="<p>no</p>"</script><form><p>Name</p></form><div class="ad">Buy</div><p>End</p></article>
<section id="comments"><p>I disagree with all of this</p></section><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_the_rest_out(spark):
    assert extraction.main_text(PAGE) == "Head & line\n\nOne two three four\n\nFive é six\n\nEnd"
    plain = "<div><a href=a>x</a> <a href=b>y</a></div>" + f"<div><p>{'long text ' * 30}</p><p>Short.</p><p>{'more text ' * 30}</p></div>" + "<div><a href=c>z</a></div>"
    assert extraction.main_text(plain) == "\n\n".join([("long text " * 30).strip(), "Short.", ("more text " * 30).strip()])
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<article><p>cut off</p><foo", "old"), (5, "<article>" + "<p>a</p>" * 20_000, "old")]
    found = {r.page_id: r for r in extraction.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert (found[2].text, found[3].text, found[4].text) == ("", "", "cut off")
    assert found[5].n_chars == 20_000 * 3 - 2


def test_one_boilerplate_word_does_not_lose_the_article():
    body = "<h1>Head</h1><p>One.</p><p>Two.</p>"
    for start, end in (
        ('<article class="post has-comments">', "</article>"), ('<main class="no-sidebar">', "</main>"), ('<div class="content with-sidebar">', "</div>"),
        ('<article class="sponsored">', "</article>"), ('<main id="search">', "</main>"), ('<div class="post comments-open">', "</div>"),
        ('<article><header class="entry-header">', "</header></article>"),
    ):
        assert extraction.main_text(f"<nav>Home</nav>{start}{body}{end}<footer>us</footer>") == "Head\n\nOne.\n\nTwo.", start
    long = ("long text " * 30).strip()
    assert extraction.main_text(f'<div class="widget"><p>{long}</p><p>Short.</p><p>{long}</p></div>') == f"{long}\n\nShort.\n\n{long}"
    assert extraction.main_text(f'<article>{body}<div class="ad">Buy this now</div>{body}</article>') == "\n\n".join(["Head", "One.", "Two."] * 2)
    comments = '<section id="comments"><article class="comment"><div class="comment-text">I disagree</div></article></section>'
    assert extraction.main_text(f'<article>{body}<div class="post-share">Share this</div>{comments}</article>') == "Head\n\nOne.\n\nTwo."


def test_head_may_lack_its_end_tag():
    for page in (
        "<html><head><title>T</title><body><article><p>Text</p></article></body></html>",
        "<head><title>T</title><noscript><link href=a><body><article><p>Text</p></article>",
        "<head><meta charset=utf-8><article><p>Text</p></article>",
        "<head><title>T</title><b></b><article>Text</article>",
    ):
        assert extraction.main_text(page) == "Text", page
    assert extraction.main_text(f"<head><title>T</title>{'bare text ' * 30}") == ("bare text " * 30).strip()


def test_a_sign_without_a_tag_is_text():
    for end in ("x < 5 and then the rest", "I <3 you", "ends with <"):
        assert extraction.main_text(f"<article><p>{end}") == end
        assert extraction.main_text(f"<article><p>{end}<a href='x < y") == end


def test_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(8)
    for _ in range(60):
        n = int(rng.integers(1, 9))
        leans = rng.normal(size=n).tolist()
        edges = [(int(a), int(b), float(c)) for a, b, c in zip(rng.integers(0, n, n), rng.integers(0, n, n), rng.random(n), strict=True) if a != b]
        cost = lambda side: sum(abs(x) for x, s in zip(leans, side, strict=True) if (x > 0) != s) + sum(c for a, b, c in edges if side[a] != side[b])
        best = min(cost([bool(bits >> i & 1) for i in range(n)]) for bits in range(1 << n))
        assert cost(extraction.minimum_cut(leans, edges)) == pytest.approx(best)
