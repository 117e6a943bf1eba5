"""Main text, WARC archives, language identification and embedding groups on small tables.

All pages, texts and vectors are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import html as pages_module
from linkrank.llm.html import extract_main_text, main_text
from linkrank.llm.langid import document_languages, fit, page_languages
from linkrank.llm.neardup import near_duplicate_vectors
from linkrank.llm.warc import OLD_VERSION, VERSION, archive_summary, read_archives, reachable, write_archives
from tests.llm.frames import documents

STORY = ["A first paragraph, with some text in it; and more.", "The second one is longer, as it says a lot. Really, it does!"]
ARTICLE = f"<h1>Title</h1><p>{STORY[0]}<p>{STORY[1]}</p><p>Short.</p>"
EXPECTED = "\n".join(["Title", *STORY, "Short."])


@pytest.mark.parametrize("page", [
    f"<html><body><nav><a href=1>Home</a></nav><article>{ARTICLE}</article><footer>&copy; me</footer></body></html>",
    f"<body><header>Site</header><ul class='menu'><li>x</ul><main>{ARTICLE}<form>Mail <input></form></main><aside>See</aside>",
    f"<body><div class='site-header'>Site</div><div id='content'>{ARTICLE}</div><div class='comments'><p>I, too, like it.</p></div>",
    f"<body><div><a href=1>One</a> <a href=2>Two</a></div><div>{ARTICLE}</div><script>var a = '<p>no</p>';</script></body>",
    f"<body><div class='cookie-notice'>We use cookies.</div><article>{ARTICLE}<div class='ad'>Buy, now!</div></article>",
])
def test_main_text_is_the_article_alone(page):
    assert main_text(page) == EXPECTED


@pytest.mark.parametrize("page", [
    f"<body><div class='content with-sidebar'>{ARTICLE}</div></body>",
    f"<body><article class='post has-comments'>{ARTICLE}</article><div class='comments'><p>{'I, too, like it. ' * 20}</p></div>",
    f"<body><div id='page-widget'><article>{ARTICLE}<div class='ad'>Buy, now!</div></article></div></body>",
])
def test_names_do_not_remove_the_article(page):
    assert main_text(page) == EXPECTED


@pytest.mark.parametrize("body", [f"<body><article>{ARTICLE}</article></body>", f"<article>{ARTICLE}</article>"])
def test_a_head_without_end_tag_ends_where_the_body_begins(body):
    assert main_text(f"<html><head><meta charset=utf-8><title>Site</title><link rel=icon href=x>{body}</html>") == EXPECTED


LINKS = "<ul><li><a href=1>Home</a></li><li><a href=2>All the news</a></li></ul>"


@pytest.mark.parametrize("page", [
    f"<body><article>{LINKS}{ARTICLE}</article></body>",
    f"<body><article>{ARTICLE}<h2>More to read</h2>{LINKS}</article></body>",
    f"<body><div>{LINKS}{ARTICLE}</div><div><div><p>I like it.</p></div><div><p>Me too.</p></div></div></body>",
    f"<body><article>{ARTICLE}<div class=reply><p>{'I, too, like it. ' * 5}</p></div></article></body>",
])
def test_link_lists_and_comments_need_no_helpful_names(page):
    assert main_text(page) == EXPECTED


def test_the_ratios_of_tag_paths_decide(monkeypatch):
    page = f"<body><article>{LINKS}{ARTICLE}</article></body>"
    monkeypatch.setattr(pages_module, "path_ratios", lambda elements, blocks: (np.ones(len(blocks)), np.ones(len(blocks))))
    assert main_text(page) == f"Home\nAll the news\n{EXPECTED}"


def test_headings_and_lists_of_the_article_stay():
    page = f"""<article><h1><a href=/self>Title</a></h1><div><a href=/me>Author</a></div><p>{STORY[0]}</p>
        <h2>List</h2><h3>Part</h3><ul><li>Milk</li><li>Eggs from <a href=x>here</a></li></ul><h2>See also</h2><h3>Here</h3>{LINKS}</article>"""
    assert main_text(page) == "\n".join(["Title", STORY[0], "List", "Part", "Milk", "Eggs from here"])
    assert main_text("<article><h1>Title</h1></article>") == "Title"
    assert main_text("<article><p><a href=1>All of it is a link.</a></p></article>") == "All of it is a link."


@pytest.mark.parametrize("tag", ["<b>", "<div>", "<div class=ad>", "<ul><li>"])
def test_deeply_nested_pages_are_read(tag):
    assert main_text(f"<body>{tag * 20_000}some text, here") == "some text, here"


def test_words_in_other_attributes_hide_nothing():
    page = "<article><p title='The hidden valley'>See <a href='/hidden-gems' data-hidden=1>these gems</a>, <span class=ad>buy</span>now.</p></article>"
    assert main_text(page) == "See these gems, now."


def test_a_long_quotation_does_not_replace_the_article():
    paragraph, quotation = "word, " * 3 + "text " * 36, "long, " * 8 + "quotation " * 75
    parts = [f"<p>{paragraph}</p>"] * 10 + [f"<blockquote><p>{quotation}</p></blockquote>"] + [f"<p>{paragraph}</p>"] * 9
    expected = [paragraph.strip()] * 10 + [quotation.strip()] + [paragraph.strip()] * 9
    menu = "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul>"
    assert main_text(f"<body>{menu}<div>{''.join(parts)}</div></body>") == "\n".join(expected)
    halves = f"<div>{''.join(parts[:12])}</div><div>{''.join(parts[12:])}</div>"
    assert main_text(f"<body>{menu}{halves}</body>") == "\n".join(expected)


def test_a_short_teaser_element_does_not_replace_the_article():
    paragraph = "A sentence, with some words in it, that goes on. " * 4
    page = f"<body><div>{f'<p>{paragraph}</p>' * 8}</div><article><p>{paragraph}</p></article></body>"
    assert main_text(page).count(paragraph.strip()) == 9


def test_text_is_decoded_and_white_space_joined():
    assert main_text("<article><p>a &lt;b&gt;\n\n c&nbsp;d <b>e</b>f<br>g</article>") == "a <b> c d ef g"


def test_main_text_of_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "plain"), (5, "u", "<article>" + "<p>x, y.</p>" * 20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {1: "", 2: "", 3: "", 4: "plain", 5: "\n".join(["x, y."] * 20_000)}


FALSE_RECORD = f"{VERSION}WARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def test_archives_survive_record_starts_inside_pages(spark, out_dir):
    html = {1: "plain é", 2: None, 3: f"x{FALSE_RECORD}{FALSE_RECORD}y\r\n\r\n", 4: "", 5: "plain é", 6: VERSION, 7: "\r\n\r\n",
            8: f"x{FALSE_RECORD}{FALSE_RECORD}y\r\n\r\n", 9: "z" * 200_000}
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nX: 1", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r[1:]) for r in archive_summary(pages.repartition(2)).collect()}
    first: dict[str, int] = {}
    expected = {}
    for i, h in html.items():
        data = (h or "").encode()
        response = first.setdefault(h or "", i)
        expected[i] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                       "response" if response == i else "revisit", None if response == i else response)
    assert found == expected

    write_archives(pages.coalesce(1), f"{out_dir}/warc", min_bytes=10 ** 9)
    payloads = sorted(r["payload"] for r in read_archives(spark, f"{out_dir}/warc").collect())
    assert payloads == sorted(h or "" for h in html.values())


def test_older_archives_are_read(spark, out_dir):
    bodies = ["first", f"second {OLD_VERSION}within", f"third {VERSION}"]
    blocks = [f"HTTP/1.1 200 OK\r\n\r\n{body}" for body in bodies]
    records = [f"{OLD_VERSION}WARC-Type: response\r\nContent-Length: {len(b)}\r\n\r\n{b}\r\n\r\n" for b in blocks]
    Path(out_dir, "old.warc").write_bytes("".join(records).encode())
    found = read_archives(spark, f"{out_dir}/old.warc", OLD_VERSION)
    assert sorted(r["payload"] for r in found.collect()) == bodies


def test_chains_skip_candidates_inside_records():
    offsets = np.array([0, 50, 100, 130, 200])
    assert reachable(offsets, np.array([100, 60, 200, 200, 300])).tolist() == [True, False, True, False, True]
    assert reachable(np.array([5]), np.array([9])).tolist() == [False]


def test_no_pages_give_no_records(spark):
    assert archive_summary(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


ENGLISH = "the weather is nice and we walk through the town with our friends"
GERMAN = "das wetter ist schön und wir gehen mit unseren freunden durch die stadt"


def test_languages_of_documents_and_pages(spark):
    rows = [(i, f"{ENGLISH if i % 2 else GERMAN} {i}", "en" if i % 2 else "de") for i in range(200)]
    odd = [(1000, None, "en"), (1001, "", None), (1002, "12 34 !!", "en"), (1003, ENGLISH, None), (1004, GERMAN * 500, "xx")]
    docs = documents(spark, [*rows, *odd]).withColumn("language", F.lit("clash"))
    found = {r["doc_id"]: (r["language"], r["kept"]) for r in document_languages(docs).collect()}
    assert all(found[i] == (lang, True) for i, _, lang in rows)
    assert [found[i] for i in range(1000, 1005)] == [(None, False)] * 3 + [("en", True), ("de", True)]

    pages = spark.createDataFrame(
        [(i, f"https://www.h{i % 4}.{'uk' if i % 2 else 'de'}/x", f"<html lang='{lang}-XX'><p>{text}</p>") for i, text, lang in rows]
        + [(500, "http://h0.de/", "<html lang=de><p>no</p>"), (501, None, None)], "page_id long, url string, html string")
    found = {r["page_id"]: r["language"] for r in page_languages(pages, fit(docs)).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    assert found[500] == "de" and found[501] is None


def test_rare_languages_are_known_and_others_rejected(spark):
    italian = "il tempo è bello e noi camminiamo per la città con i nostri amici"
    rows = [(i, f"{ENGLISH if i % 2 else GERMAN} {i}", "en" if i % 2 else "de") for i in range(1600)]
    rows += [(2000 + i, f"{italian} {i}", "it") for i in range(8)]
    odd = [(3000, "погода хорошая и мы гуляем по городу с нашими друзьями", None), (3001, "xqzv kjwq pfxg vvkq zzxj qwpk jxqh " * 3, "en")]
    found = {r["doc_id"]: (r["language"], r["kept"]) for r in document_languages(documents(spark, [*rows, *odd])).collect()}
    assert all(found[i] == (lang, True) for i, _, lang in rows)
    assert not found[3000][1] and not found[3001][1]


def test_languages_of_no_documents(spark):
    assert document_languages(documents(spark, [])).count() == 0


def vector_groups_by_hand(rows: list[tuple[int, list, int]]) -> dict[int, tuple[int, int, bool]]:
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    link = (units @ units.T >= 0.93) & (labels[:, None] == labels[None, :])
    ids = np.array([r[0] for r in rows])
    root = ids.copy()
    while True:
        least = np.where(link, root[None, :], 10 ** 9).min(axis=1)
        if (least == root).all():
            break
        root = least
    return {int(i): (int(n) - 1, int(r), bool(i == r)) for i, n, r in zip(ids, link.sum(axis=1), root, strict=True)}


def test_embedding_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("linkrank.llm.neardup.CHUNK", 16)
    rng = np.random.default_rng(4)
    rows: list[tuple[int, list | None, int | None]] = []
    for label in (0, 1):
        for size in (60, 2, 3, *[1] * 300):
            centre = rng.normal(size=24)
            rows += [(len(rows) + k, (centre + 0.1 * rng.normal(size=24) * (size > 1)).tolist(), label) for k in range(size)]
    rows += [(5000 + i, rows[0][1], 0) for i in range(3)]
    rows += [(6000, None, 1), (6001, [0.0] * 24, 1), (6002, [float("nan"), *[1.0] * 23], 1), (6003, [None, *[1.0] * 23], 1),
             (6004, rows[0][1], None), (6005, [float("inf"), *[1.0] * 23], 1), (6006, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("unit", F.lit(1))
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(vectors).collect()}

    expected = vector_groups_by_hand([r for r in rows if r[0] < 6000])
    expected |= {r[0]: (0, r[0], True) for r in rows if r[0] >= 6000}
    assert found == expected


def test_groups_of_near_copies_that_are_linked_with_each_other(spark):
    rng = np.random.default_rng(8)
    first, second = np.eye(32)[0], 0.955 * np.eye(32)[0] + 0.2966 * np.eye(32)[1]
    rows = [(i, ((first if i % 2 else second) + 0.01 * rng.normal(size=32)).tolist(), 0) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(vectors).collect()}
    assert found == vector_groups_by_hand(rows)
    assert {root for _, root, _ in found.values()} == {0}


def test_all_vectors_are_compared_when_sweeps_miss_links(spark, monkeypatch):
    for name, value in {"WINDOW": 2, "SWEEPS": 1, "AUDITS": 0, "CHUNK": 64}.items():
        monkeypatch.setattr(f"linkrank.llm.neardup.{name}", value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(100, 24))
    rows = [(i, (centres[i % 100] + 0.15 * rng.normal(size=24)).tolist(), 0) for i in range(300)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(vectors).collect()}
    assert found == vector_groups_by_hand(rows)


def test_embedding_groups_of_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
