"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier scores each block's log-odds of being content, which set its capacity from
the source or to the sink. Smoothness edges connect adjacent blocks and same-tag siblings, so an
isolated link inside an article is kept and an isolated sentence inside a menu is dropped.

Tags and class names are ordinary classifier features with bounded weights. They are ignored on the
elements enclosing the densest text, because layouts use arbitrary names for their wrappers.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.llm.batches import sliced_udf, sanitize_text
from pathcredit.llm.mincut import min_cut_source_side
from pathcredit.llm.page_blocks import (
    AMBIGUOUS,
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    MAIN,
    PLAIN,
    UNMARKED,
    Block,
    Element,
    parse_page,
)

# Block features and their prior weights, which training starts from and regularizes towards.
PRIOR_WEIGHTS = {
    "constant": -4.5,
    "log of its length": 0.5,
    "share of links": -7.0,
    "ends a sentence": 0.5,
    "is a paragraph": 0.5,
    "is the title": 3.0,
    "lies in the densest element": 4.0,
    "reads like a notice": -2.5,
    "is marked as furniture": -13.0,
    "is marked ambiguously": -1.5,
    "is a scrap that is marked ambiguously": -10.0,
}
SAMPLE_PAGES = 2000

# Log-odds added to the classifier's score based on semantic markup.
_MARKUP_ODDS = {UNMARKED: 0.0, MAIN: 1.0, ARTICLE: 4.0}
_OUTSIDE_ARTICLE_ODDS = -2.0
# Cut costs, in log-odds, between adjacent siblings and between successive same-tag siblings.
_ADJACENCY, _PROXIMITY = 2.0, 1.0
_MAX_TREE_DISTANCE = 10
_TITLE_BOOST, _TITLED_TEXT_BOOST = 3, 20
# When finding the densest element, text is discounted by this factor per enclosing boilerplate mark.
_LABEL_SMOOTHING = 0.1
_PRIOR_STRENGTH = 0.05
_CAPACITY_SCALE = 1000
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(cookies|all rights reserved|privacy policy|terms of (use|service)|subscribe|"
    r"newsletter|sign (in|up)|log in|advertisement|sponsored|share this)\b",
    re.IGNORECASE,
)
_NOTICE_CHARS, _SCRAP_CHARS = 300, 80


def train_block_classifier(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> list[float]:
    """Fit the classifier's weights on the ``sample_pages`` pages with the smallest id hashes.

    Weak labels come from the markup: blocks in an article are content, blocks in a menu, footer or
    advert are not, and the rest are skipped. Spark counts blocks per combination of rounded
    features, which bounds the collected table. Returns the prior weights if no block is labelled.
    """
    id_hash = F.xxhash64("page_id").alias("draw")
    cutoff = (
        pages.select(id_hash)
        .orderBy("draw")
        .limit(sample_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    examples_udf = sliced_udf(_build_training_examples, "array<array<double>>")
    example_counts = (
        pages.where(id_hash <= F.lit(cutoff))
        .select(F.explode_outer(examples_udf(sanitize_text("html"))).alias("example"))
        .groupBy("example")
        .count()
        .collect()
    )
    table = np.array(
        sorted([*example, count] for example, count in example_counts if example)
    )
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if len(table):
        features = table[:, :-2]
        labels = table[:, -2]
        sample_weights = table[:, -1] / table[:, -1].sum()
        # The logistic curvature is at most 1/4, so steps using this Hessian bound cannot overshoot.
        hessian_bound = (
            features.T * sample_weights / 4
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        for _ in range(200):
            errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
            gradient = features.T @ (sample_weights * errors) + _PRIOR_STRENGTH * (
                weights - prior
            )
            weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights.tolist()


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, and the main ``text`` of its full ``html``.

    Blocks have their character references decoded and whitespace collapsed, and are joined in
    document order by a blank line. ``weights`` default to those trained on these pages.

    Null or empty HTML, or a page with only boilerplate, yields empty text. Malformed markup is
    parsed on a best-effort basis. Ties between the two labels resolve to boilerplate. Null ids,
    null URLs and duplicate rows pass through. Other columns are not read, and empty input returns
    no rows.
    """
    weights = train_block_classifier(pages) if weights is None else list(weights)

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    text = sliced_udf(extract_batch, "string")(sanitize_text("html"))
    return pages.select("page_id", "url", text.alias("text"))


def extract_page_text(html: str, weights: Sequence[float]) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    page = _Page(html)
    blocks, terminal_capacities = page.blocks, []
    for block in blocks:
        features = page.features(block, page.furniture[block.element])
        log_odds = math.sumprod(weights, features) + page.markup_odds(block.element)
        terminal_capacities.append(round(_CAPACITY_SCALE * log_odds))
    edges = [
        (a, b, round(_CAPACITY_SCALE * cost))
        for a, b, cost in _smoothness_edges(blocks)
    ]
    content_mask = min_cut_source_side(terminal_capacities, edges)
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


class _Page:
    """A parsed page's blocks and their positions relative to the main text."""

    def __init__(self, html: str):
        self.blocks, elements = parse_page(html)
        main_root = densest = _densest_element(self.blocks, elements)
        while main_root.parent.mark == ARTICLE:
            main_root = main_root.parent
        self.densest = _subtree(densest, elements)
        self.main = _subtree(main_root, elements)
        self.furniture = {densest: PLAIN}
        while densest.parent not in self.furniture:
            densest = densest.parent
            self.furniture[densest] = PLAIN
        for element in elements:
            if element not in self.furniture:
                boilerplate_level = element.furniture(element in self.main)
                self.furniture[element] = max(
                    boilerplate_level, self.furniture[element.parent]
                )
        # Teasers and comments may also use article markup, so only consider the main text.
        candidates = (
            element for element in self.main if self.furniture[element] != FURNITURE
        )
        self.has_article = any(element.mark == ARTICLE for element in candidates)

    def markup_odds(self, element: Element) -> float:
        """Return the log-odds adjustment for being inside or outside the page's article."""
        in_article = element.mark == ARTICLE
        if (in_article or self.has_article) and not (
            in_article and element in self.main
        ):
            return _OUTSIDE_ARTICLE_ODDS
        return _MARKUP_ODDS[element.mark]

    def features(self, block: Block, boilerplate_level: int) -> list[float]:
        """Return a block's feature vector, in the order of ``PRIOR_WEIGHTS``."""
        text, link_density, element = block
        ends_sentence = text[-1] in '.!?…。"”'
        is_short = len(text) < _NOTICE_CHARS
        is_fragment = not (
            ends_sentence or len(text) > _SCRAP_CHARS or element.box.tag in HEADING_TAGS
        )
        return [
            1.0,
            round(2 * math.log(len(text))) / 2,
            round(link_density, 1),
            float(ends_sentence),
            float(element.box.tag in ("p", "pre", "blockquote")),
            float(element.box.tag == "h1"),
            float(element in self.densest),
            float(is_short and bool(_BOILERPLATE_PATTERN.search(text))),
            float(boilerplate_level == FURNITURE),
            float(boilerplate_level == AMBIGUOUS),
            float(boilerplate_level == AMBIGUOUS and is_fragment),
        ]

    def examples(self) -> Iterator[list[float]]:
        """Yield the features of each weakly labelled block, with the label appended.

        Boilerplate marks would leak the label, so they are zeroed and keep their prior weights.
        """
        for block in self.blocks:
            boilerplate_level = self.furniture[block.element]
            if boilerplate_level == FURNITURE or (
                boilerplate_level == PLAIN and block.element.mark == ARTICLE
            ):
                yield [*self.features(block, PLAIN), float(boilerplate_level == PLAIN)]


def _build_training_examples(htmls: pa.Array) -> pa.Array:
    page_examples = [list(_Page(html).examples()) for html in htmls.to_pylist()]
    return pa.array(page_examples, pa.list_(pa.list_(pa.float64())))


def _densest_element(blocks: list[Block], elements: list[Element]) -> Element:
    """Return the element with the most non-link text in its nearest descendants."""
    confidence = {elements[0]: 1.0}
    for element in elements[1:]:
        confidence[element] = confidence[element.parent]
        if element.furniture():
            confidence[element] *= _LABEL_SMOOTHING * element.may_wrap_the_page(
                _NOTICE_CHARS
            )
        if (
            element.tag in ("article", "main")
            and element.heading
            and confidence[element]
        ):
            confidence[element] = max(
                confidence[element], _LABEL_SMOOTHING * _TITLE_BOOST
            )
    density: Counter[Element] = Counter()
    for text, link_density, element in blocks:
        if weight := confidence[element] * len(text) * (1 - link_density):
            # Text directly inside a boilerplate-marked element counts towards it, not its parent.
            parent = element if element.furniture() else element.box.parent
            decay = 0.95 if _is_section(parent) else 0.5
            for container, factor in {parent.parent: decay, parent: 1.0}.items():
                if (
                    container is parent
                    or parent.furniture(in_main_text=True) != FURNITURE
                ):
                    density[container] += factor * weight
    # Boost the title's container: it is more likely to be the article than a longer thread is.
    title_parents = (element.parent for element in elements if element.tag == "h1")
    for container in {
        node.parent if _is_section(node) else node for node in title_parents
    } & density.keys():
        is_long = density[container] > _NOTICE_CHARS * confidence[container]
        density[container] *= _TITLED_TEXT_BOOST if is_long else _TITLE_BOOST
    return max(density, key=density.get, default=elements[0])


def _is_section(element: Element) -> bool:
    """Return whether the element is a nested ``section``, and so only part of its parent's text."""
    return element.tag == "section" and element.parent.tag not in ("body", "html")


def _subtree(root: Element, elements: list[Element]) -> set[Element]:
    subtree = {root}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield index pairs of blocks that should share a label, with the cost of cutting the edge."""
    last_sibling_by_tag: dict[tuple[Element, str], int] = {}
    for i, block in enumerate(blocks):
        box = block.element.box
        if i:
            distance = _tree_distance(blocks[i - 1].element.box, box)
            yield i - 1, i, _ADJACENCY / 2 ** max(distance - 2, 0)
        if (sibling := last_sibling_by_tag.get((box.parent, box.tag))) is not None:
            yield sibling, i, _PROXIMITY
        last_sibling_by_tag[box.parent, box.tag] = i


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
        distance += 1
    return distance
