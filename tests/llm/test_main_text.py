import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from pixelsieve.llm.main_text import PageModel, _extract, extract_main_text
from pixelsieve.llm.page_layouts import labelled_pages
from pixelsieve.llm.page_tree import block_texts, read_page


@pytest.fixture(scope="module")
def model():
    return PageModel(labelled_pages(1500))


def test_messages_give_exact_marginals(model):
    """Compare with summing over all labellings of small made-up pages."""
    from itertools import product
    from math import exp, prod

    from pixelsieve.llm.main_text import features
    for source in ("<div><p>some text</p><a>x</a></div>", "<nav><ul><li>a<li>b</ul></nav><article><p>text text</article>"):
        page = read_page(source)
        n = len(page.tags)
        odds = [exp(sum(model.weights.get(x, 0.0) for x in own)) for own in features(page)]
        odds[0] *= 1e-3
        total, on = 0.0, [0.0] * n
        for labels in product((0, 1), repeat=n):
            weight = prod(o for o, x in zip(odds, labels) if x) * prod(
                model.steps[labels[page.parents[i]]][labels[i]] for i in range(1, n))
            total += weight
            on = [a + weight * x for a, x in zip(on, labels)]
        assert model.content(page) == pytest.approx([x / total for x in on])


def test_held_out_layouts(model):
    right = total = 0
    for source in labelled_pages(200, seed=77):
        page = read_page(source)
        sure = model.content(page)
        for element, _, text in page.runs:
            marked, apart = element, False
            while marked > 0 and "data-main" not in page.attributes[marked]:
                apart |= page.tags[marked] in ("nav", "aside", "section", "form") or "=" in page.attributes[marked].replace("href=", "")
                marked = page.parents[marked]
            total += len(text)
            right += len(text) * ((sure[element] >= 0.5) == (marked > 0 and not apart))
    assert right / total > 0.98


def test_article_among_boilerplate(spark, model):
    """A made-up page with unclosed tags, references and every kind of boilerplate."""
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>"</p>"</script></head><body>
      <header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="a">One</a><li><a href="b">Two</a></ul></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p><b>First&nbsp;block<br>goes
      on<p>Second <a href="x">block</a> of text &lt;here&gt;</p><div class="advert">Buy now</div></article>
      <section class="comments"><div class="comment"><p>Nice text</p></div></section>
      <aside class="sidebar">Related things</aside><form><input><button>Send</button></form><footer>&copy; me</footer>"""
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<nav>menu", "x")], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_main_text(rows, model).collect()}
    assert found == {1: "Title & more\n\nFirst block goes on\n\nSecond block of text <here>", 2: "", 3: "", 4: ""}
    assert extract_main_text(rows.limit(0), model).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<b", ">", "<div class='a'>", "</div>", "text", "&amp;", "<!--", "-->", "<script>", "</", "<br/>", "\"", "<li>"])))
def test_any_markup_parses(model, parts):
    page = read_page("".join(parts))
    assert all(0 <= parent < i for i, parent in enumerate(page.parents) if i)
    assert all(0 <= x <= 1 for x in model.content(page))
    assert all(x == " ".join(x.split()) for x in block_texts(page.runs))


def test_texts_leave_in_parts_of_a_batch():
    # made-up pages
    pages = [f"<html><body><nav>Menu</nav><article><p>Story number {i} of the day.</p></article></body></html>" for i in range(1200)]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1200)), "html": pages})
    model = SimpleNamespace(value=SimpleNamespace(main_text=lambda html: html[40:70]))
    parts = list(_extract(model)(iter([batch])))
    assert max(map(len, parts)) <= 500
    assert [row for part in parts for row in part.to_pylist()] == [{"page_id": i, "text": page[40:70]} for i, page in enumerate(pages)]
