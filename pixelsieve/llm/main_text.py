"""Extract the main text of web pages with a tree-shaped probability model.

Each element of a page is either content or not. What an element looks like (its tag,
names, amount of text and share of links) speaks for one or the other, and so does its
parent: content mostly lies in content. Sum-product messages pass from the leaves to
the root and back, after which every element has the exact probability of being content
given the whole page. Both kinds of potentials are counted on labelled pages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelsieve.llm.arrays import row_slices
from pixelsieve.llm.page_layouts import labelled_pages
from pixelsieve.llm.page_tree import BLOCKS, Page, block_texts, names_in, read_page
from pixelsieve.session import ship_package

TRAINING_PAGES = 1500


def features(page: Page) -> list[list[str]]:
    """What speaks for or against each element, as names."""
    tags, attributes, parents, runs = page
    text, linked = [0] * len(tags), [0] * len(tags)
    for element, _, run in runs:
        text[element] += len(run)
    for i in range(len(tags) - 1, 0, -1):
        if tags[i] == "a":
            linked[i] = text[i]
        text[parents[i]] += text[i]
        linked[parents[i]] += linked[i]
    found = []
    for i, tag in enumerate(tags):
        own = [tag]
        if tag in BLOCKS:
            share = 4 * linked[i] // text[i] if text[i] else 5
            own += [f"links {share}", f"text {min(6, text[i].bit_length() // 2)}"]
            own += [f"named {name}" for name in names_in(attributes[i])]
        found.append(own)
    return found


class PageModel:
    """Log-potentials of elements and of parent-child pairs for (not content, content)."""

    def __init__(self, pages: Iterable[str]):
        """Count on pages whose content elements are marked ``data-main``; what they hold is content unless it is named apart."""
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        steps = [[1.0, 1.0], [1.0, 1.0]]
        totals = [1, 1]
        for source in pages:
            page = read_page(source)
            labels = [0] * len(page.tags)
            for i, parent in enumerate(page.parents):
                if i:
                    apart = page.tags[i] in ("nav", "aside", "section", "form") or names_in(page.attributes[i])
                    labels[i] = int("data-main" in page.attributes[i] or (labels[parent] and not apart))
                    steps[labels[parent]][labels[i]] += 1
            for label, own in zip(labels, features(page)):
                totals[label] += 1
                seen[label].update(own)
        self.weights = {name: math.log((seen[1][name] + 0.5) / (totals[1] + 1)) - math.log((seen[0][name] + 0.5) / (totals[0] + 1))
                        for name in {*seen[0], *seen[1]}}
        self.steps = [[x / sum(row) for x in row] for row in steps]

    def content(self, page: Page) -> list[float]:
        """The probability of each element to be content, by messages up and down the tree."""
        parents = page.parents
        n = len(parents)
        (s00, s01), (s10, s11) = self.steps
        weights = self.weights
        up = [math.exp(max(-30.0, min(30.0, sum(weights.get(x, 0.0) for x in own)))) for own in features(page)]
        # ratios of content to not content; a child's message is what it says of its parent
        said = [1.0] * n
        for i in range(n - 1, 0, -1):
            said[i] = (s10 + s11 * up[i]) / (s00 + s01 * up[i])
            up[parents[i]] = min(1e100, max(1e-100, up[parents[i]] * said[i]))
        belief = [0.0] * n
        belief[0] = up[0] * 1e-3  # the root is hardly ever content
        for i in range(1, n):
            rest = belief[parents[i]] / said[i]
            belief[i] = min(1e100, max(1e-100, up[i] * (s01 + s11 * rest) / (s00 + s10 * rest)))
        return [x / (1 + x) for x in belief]

    def main_text(self, source: str | None) -> str:
        page = read_page(source or "")
        sure = self.content(page)
        return "\n\n".join(block_texts([run for run in page.runs if sure[run[0]] >= 0.5]))


def _extract(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            texts = [model.value.main_text(x.as_py()) for x in batch.column("html")]
            names = [c for c in batch.schema.names if c != "html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())], [*names, "text"])
    return run


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html_column: str = "html") -> DataFrame:
    """The pages' other columns and ``text``: blocks of main text, joined by empty lines.

    Without a ``model``, one is trained on ``TRAINING_PAGES`` made-up layouts. A null or empty page, or one
    without main text, gives an empty text. A column that is called ``text`` already is replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model or PageModel(labelled_pages(TRAINING_PAGES)))
    kept = [F.col(c) for c in pages.columns if c not in (html_column, "text")]
    schema = ", ".join([*(f"`{c}` {t}" for c, t in pages.dtypes if c not in (html_column, "text")), "text string"])
    return pages.select(*kept, F.col(html_column).alias("html")).mapInArrow(_extract(shared), schema)
