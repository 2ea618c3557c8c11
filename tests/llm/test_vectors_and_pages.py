"""Embedding links, graph components, wavelet files and page texts, on rows made up for these tests."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest

from ferryman.llm.components import connected_components
from ferryman.llm.embeddings import link_embeddings
from ferryman.llm.html import main_text, page_texts
from ferryman.llm.wavelet import WaveletMatrix


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    vectors = [base[i % 12] + rng.normal(size=16) * (0.05 + 0.02 * (i % 5)) for i in range(150)]
    rows = [(i, [float(x) for x in np.float32(v)], i % 12 % 2) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] + [1.0] * 15, 0), (303, [None] + [1.0] * 15, 0),
           (304, rows[0][1], None), (305, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r for r in link_embeddings(spark, df, rows_per_tile=40).collect()}
    data = np.array([r[1] for r in rows])
    norm, label = np.linalg.norm(data, axis=1), np.array([r[2] for r in rows])
    near = (data @ data.T / np.outer(norm, norm) >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(near, component, len(rows)).min(axis=1))
    assert near.any() and len(got) == len(rows) + len(odd)
    for i, row in enumerate(rows):
        r = got[row[0]]
        assert (r.n_links, r.component_id) == (near[i].sum(), rows[component[i]][0])
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(60) if i % 20 != 19] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: i // 20 * 20 for i in range(60)} | {100 + i: 100 for i in range(30)}


def test_wavelet_matrix_answers_from_its_bytes():
    ids = np.random.default_rng(0).integers(0, 50, 1500).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, np.array([5]), np.array([0, 1500])).to_bytes())
    assert (matrix.tokens() == ids).all()
    assert all(matrix.access(i) == ids[i] for i in range(0, 1500, 31))
    assert all(matrix.count(t, 100, 900) == (ids[100:900] == t).sum() for t in range(60))
    places = np.flatnonzero(ids == 7)
    assert [matrix.find(7, k) for k in range(len(places))] == places.tolist()
    with pytest.raises(IndexError):
        matrix.find(7, len(places))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>
paragraph with some words.<p>Second one, with a <a href=x>link</a> in it.</p><script>var t="</p>";</script>
<section class="comments"><p>Great post, thanks a lot for writing it!</p></section></article>
<aside>Other news</aside><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page(spark):
    assert main_text(PAGE) == ("A & B\nFirst bold paragraph with some words.\nSecond one, with a link in it.")
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>menu</nav>"), (5, "u", "only text"),
            (6, "u", "<div>" * 3000 + "deep" + "</div>" * 3000)]
    got = {r.page_id: r for r in page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[i].text for i in range(2, 7)] == ["", "", "", "only text", "deep"]
    assert got[5].n_chars == 9 and len(got) == 6


def test_main_text_goes_by_density_before_names():
    """Pages made up for this test."""
    story = "".join(f"<p>Paragraph {i} tells a good deal about the matter, in plain words and at some length.</p>"
                    for i in range(6))
    text = "\n".join(re.findall("<p>(.*?)</p>", story))
    links = "<ul>" + "".join(f"<li><a href=/{i}>Other story {i}</a></li>" for i in range(5)) + "</ul>"
    assert main_text(f'<body><div class="content with-sidebar"><article>{story}</article></div></body>') == text
    assert main_text(f'<body><div class="sidebar"><article>{story}</article></div></body>') == text
    assert main_text(f"<body><main><h1>Title</h1>{story}{links}</main></body>") == f"Title\n{text}"
    assert main_text(f"<body><main><h1>Title</h1><div>{story}</div><div>{links}</div><div>Share</div></main></body>") \
        == f"Title\n{text}"
    long = "A long paragraph in bold type says most of what there is to say. " * 9
    assert main_text(f"<body><article><p><b>{long}</b></p><p>It ends.</p></article></body>") == f"{long.strip()}\nIt ends."


def test_wrappers_and_names_around_and_inside_articles(spark):
    """Pages made up for this test."""
    story = "".join(f"<p>Paragraph {i} tells a good deal about the matter, in plain words and at some length.</p>"
                    for i in range(6))
    text = "\n".join(re.findall("<p>(.*?)</p>", story))
    remark = "<p>" + "This is something that does not belong to the story at all. " * 20 + "</p>"
    assert main_text(f"<body><form id=page><nav>Home</nav><article>{story}</article><button>Go</button></form></body>") == text
    assert main_text("<body><form>Your name <input name=n></form></body>") == ""
    last = "This one belongs to the story as much as all the others do."
    assert main_text(f'<body><article>{story}<p title="The hidden valley">{last}</p></article></body>') == f"{text}\n{last}"
    for hidden in ("hidden", "hidden=''", 'style="display: none"', "aria-hidden=true"):
        assert main_text(f"<body><article>{story}<p {hidden}>{last}</p></article></body>") == text
    for name in ("comment-list", "user-comments", "cookie-banner", "site-notice", "ad-slot"):
        assert main_text(f'<body><article>{story}<div class="{name}">{remark}</div></article></body>') == text
    assert main_text(f'<body><article>{story}<section id="on-cookie-laws"><p>{last}</p></section></article></body>') \
        == f"{text}\n{last}"
    pages = spark.createDataFrame([(1, "u", f"<p>{last}</p>", "a", 7)] * 2,
                                  "page_id bigint, url string, html string, text string, n_chars int")
    assert [tuple(r) for r in page_texts(pages).collect()] == [(1, "u", last, len(last))] * 2
    assert page_texts(pages.where("false")).isEmpty()


@pytest.mark.parametrize("page", [
    "<div>" * 100_000 + "x" + "</div>" * 100_000, "<p>" + "<b>x" * 100_000, "<b>" * 50_000 + "<div>x</div>" * 50_000,
    "<b><article>" + "<i>" * 50_000 + "</b>x" * 50_000, "<a \"'" * 100_000, "<a \"'>x" * 100_000, "<script" * 100_000,
    "<a" + " " * 100_000 + "x", "<!--" * 100_000], ids=range(9))
def test_time_grows_with_the_page(page):
    """With steps that look through all open tags or to the end of the page, these take many minutes."""
    began = time.process_time()
    main_text(page)
    assert time.process_time() - began < 30
