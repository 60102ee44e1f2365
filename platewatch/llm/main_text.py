"""Main text extraction (boilerplate removal) for web pages using a minimum cut.

Each block of a page is a graph node. A classifier estimates the log-odds that it is content from its shape features
and surrounding markup, and these become the capacities of its source and sink edges. Consecutive blocks and similar
DOM siblings are connected by weighted edges. The minimum cut separates content from boilerplate, so a short or
link-heavy line inside an article is kept, while an isolated sentence among menus is dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log, sumprod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from platewatch.llm import arrays
from platewatch.llm.batches import (
    Columns,
    map_slices,
    sanitize_text,
    with_arrow_columns,
)
from platewatch.llm.html_blocks import (
    BOILERPLATE,
    CONTENT,
    CONTENT_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)
from platewatch.llm.logistic import fit_logistic
from platewatch.llm.min_cut import min_cut_source_side

# Block shape features and their default weights before fitting.
SHAPE_FEATURES = {
    "constant": -2.5,
    "length": 0.5,
    "link_share": -4.5,
    "in_link_list": -5.0,
    "ends_sentence": 0.5,
    "in_core": 4.0,
    "is_paragraph": 0.75,
    "is_headline": 6.0,
}
DEFAULT_WEIGHTS = tuple(SHAPE_FEATURES.values())
SENTENCE_ENDS = tuple('.!?:…"”»。！？')

# Log-odds contributed by a block's surrounding markup, and the cap on the absolute contribution of its shape features.
IN_BOILERPLATE = -20.0
OUTSIDE_LANDMARK = -3.0
IN_LANDMARK = 1.5
IN_ARTICLE = 4.0
MAX_SHAPE_LOG_ODDS = 6.0

# Score multiplier for prose in the container introduced by the page's headline.
HEADLINE_FACTOR = 4

# Phrases that identify non-article content in English, German, French and Spanish.
_NON_CONTENT_HEADING_RE = re.compile(
    r"[\W\d]*+(?:(?:readers?'? |user )?comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]*+",
    re.IGNORECASE,
)
_AD_LABEL_RE = re.compile(
    r"\W*+(?:advertisement|sponsored(?: content)?|anzeige|publicité|publicidad)\W*+",
    re.I,
)
_COPYRIGHT_RE = re.compile(
    r"©|copyright (?:©|\(c\)|\d{4})|.{0,80}all rights reserved\W*\Z", re.IGNORECASE
)

_TEXT_STRUCTURE_TAGS = PARAGRAPH_TAGS | frozenset(
    "dl figure ol table tbody thead tr ul".split()
)
_CAPACITY_SCALE = 8


class BlockEvidence(NamedTuple):
    """A block's `SHAPE_FEATURES` values and the log-odds contributed by its surrounding markup."""

    shape: tuple[float, ...]
    markup_odds: float


@dataclass(frozen=True)
class BlockClassifier:
    """Weights for `SHAPE_FEATURES`, and the log-odds penalty for giving adjacent siblings different labels."""

    weights: tuple[float, ...] = DEFAULT_WEIGHTS
    smoothness: float = 2.0

    def odds(self, evidence: BlockEvidence) -> float:
        """Return the log-odds that a block is content."""
        return evidence.markup_odds + max(
            -MAX_SHAPE_LOG_ODDS,
            min(sumprod(self.weights, evidence.shape), MAX_SHAPE_LOG_ODDS),
        )


def _sum_over_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.stop] - prefix_sums[element.first]


def _flag_boilerplate_blocks(
    elements: list[Element], blocks: list[Block], article: Element | None = None
) -> list[bool]:
    """Return whether each block is inside an element marked as boilerplate.

    Marks on page-level wrappers, such as a form around the whole page, are ignored. `article` does not inherit marks
    from its ancestors, such as an unclosed menu. A heading in an article's own header counts as part of the article.
    """
    prose_sums = list(
        accumulate((len(block.text) - block.link_chars for block in blocks), initial=0)
    )
    h1_sums = list(
        accumulate((block.element.tag == "h1" for block in blocks), initial=0)
    )
    boilerplate = set()
    in_content = set()
    article_headers = set()
    for element in elements:
        prose_ratio = _sum_over_element(prose_sums, element) / max(prose_sums[-1], 1)
        wraps_page = (
            prose_ratio > 0.6
            and _sum_over_element(h1_sums, element)
            or (element.tag == "form" and prose_ratio > 0.95)
        )
        is_wrapper = wraps_page and element.tag in (
            "div",
            "form",
            "main",
            "article",
            "section",
        )
        if element is article:
            in_content.add(element)
        elif element.parent in boilerplate or (
            element.mark == BOILERPLATE and not is_wrapper
        ):
            boilerplate.add(element)
            is_header = element.tag == "header" or "header" in element.classes
            is_article_header = is_header and element.parent in in_content
            if is_article_header or (
                element.parent in article_headers and element.mark != BOILERPLATE
            ):
                article_headers.add(element)
        elif element.mark == CONTENT or element.parent in in_content:
            in_content.add(element)
    return [
        block.element in boilerplate
        and not (block.element in article_headers and block.element.tag in HEADING_TAGS)
        for block in blocks
    ]


def _is_direct_container(container: Element, element: Element) -> bool:
    return element is container or (
        element.parent is container and element.stop - element.first == 1
    )


def _find_labelled_boilerplate(blocks: list[Block]) -> Iterator[int]:
    """Yield the indices of labels such as "3 comments" or "Advertisement" and of the blocks they introduce.

    A label at the start of an element applies to the whole element. A heading in the middle of the article applies
    only to the nested containers that follow it, and is ignored if plain paragraphs follow.
    """
    h1_sums = list(
        accumulate((block.element.tag == "h1" for block in blocks), initial=0)
    )
    length_sums = list(accumulate((len(block.text) for block in blocks), initial=0))
    stop = 0
    for index, block in enumerate(blocks):
        container = block.element
        is_heading = block.element.tag in HEADING_TAGS
        is_section = is_heading and _NON_CONTENT_HEADING_RE.fullmatch(block.text)
        if (
            index < stop
            or container.tag == "h1"
            or not (is_section or _AD_LABEL_RE.fullmatch(block.text))
        ):
            continue
        while container.parent and container.stop - container.first == 1:
            container = container.parent
        stop = index + 1
        if (
            container.first == index
            and not _sum_over_element(h1_sums, container)
            and (
                is_section
                or 3 * _sum_over_element(length_sums, container) < length_sums[-1]
            )
        ):
            stop = container.stop
        while (
            is_section
            and stop < container.stop
            and not _is_direct_container(container, blocks[stop].element)
        ):
            stop += 1
        if not is_section or stop > index + 1:
            yield from range(index, stop)


def _find_headline(page: Page, is_boilerplate: list[bool]) -> int | None:
    """Return the block index of the longest heading matching the page title, falling back to the last `h1`.

    A heading flagged as boilerplate loses ties, and is eligible only if it has no link text and starts an article.
    """

    def score_heading(index: int) -> tuple[int, bool]:
        block = page.blocks[index]
        matches_title = page.title and (
            block.text in page.title or block.text.startswith(page.title)
        )
        return len(block.text) if matches_title else 0, block.element.tag == "h1"

    articles = (element for element in page.elements if element.tag in CONTENT_TAGS)
    article_starts = {
        article.first for article in articles if article.stop - article.first > 1
    }
    headings = [
        index
        for index, block in enumerate(page.blocks)
        if block.element.tag in HEADING_TAGS
        and (
            not is_boilerplate[index]
            or (index in article_starts and not block.link_chars)
        )
    ]
    candidates = (index for index in headings if any(score_heading(index)))
    return max(
        candidates,
        key=lambda index: (score_heading(index), not is_boilerplate[index], index),
        default=None,
    )


def _find_enclosing_article(page: Page, headline: int | None) -> Element | None:
    """Return the innermost `article` or `main` that contains the headline and at least one other block."""
    element = None if headline is None else page.blocks[headline].element
    while element and not (
        element.tag in CONTENT_TAGS and element.stop - element.first > 1
    ):
        element = element.parent
    return element


def _find_comment_blocks(
    page: Page, article: Element | None, is_boilerplate: list[bool]
) -> Iterator[int]:
    """Yield the block indices of articles nested in one that has its own prose, the HTML convention for comments."""
    if not article or article.tag != "article":
        return
    paragraphs = (
        i
        for i in range(article.first, article.stop)
        if not is_boilerplate[i] and page.blocks[i].element.tag == "p"
    )
    stop = next(paragraphs, article.stop) + 1
    for element in page.elements:
        if element.tag == "article" and stop <= element.first < article.stop:
            yield from range(element.first, stop := element.stop)


def _find_content_landmark(
    elements: list[Element], prose_sums: list[int], headline_article: Element | None
) -> Element | None:
    """Return the element marked up as the main content: the largest article, unless most of the prose is elsewhere.

    Prose in `headline_article`, which contains the headline, is weighted by `HEADLINE_FACTOR`.
    """

    def score_element(element: Element) -> int:
        return _sum_over_element(prose_sums, element) * (
            HEADLINE_FACTOR if element is headline_article else 1
        )

    candidates = [
        e
        for e in elements
        if (e.mark == CONTENT or e is headline_article)
        and _sum_over_element(prose_sums, e)
    ]
    largest = max(
        candidates,
        key=lambda element: (_sum_over_element(prose_sums, element), element.depth),
        default=None,
    )
    article = max(
        (element for element in candidates if element.tag == "article"),
        key=score_element,
        default=None,
    )
    if article and 3 * score_element(article) >= _sum_over_element(prose_sums, largest):
        return article
    return (
        largest
        if largest
        and (
            largest.tag == "main"
            or 4 * _sum_over_element(prose_sums, largest) >= prose_sums[-1]
        )
        else None
    )


def _find_core_blocks(
    page: Page, scope: Element, prose_sums: list[int], headline: int | None
) -> set[int]:
    """Return the block indices of the container in `scope` with the most direct prose, and of its matching siblings."""
    scores: Counter[Element] = Counter()
    lead_blocks: list[tuple[int, Element]] = []
    for index in range(scope.first, scope.stop):
        container = page.blocks[index].element
        prose_chars = prose_sums[index + 1] - prose_sums[index]
        while container is not scope and (
            container.tag in _TEXT_STRUCTURE_TAGS
            or container.stop - container.first == 1
        ):
            container = container.parent
        scores[container] += prose_chars
        if headline is not None and headline < index <= headline + 2:
            lead_blocks.append((prose_chars, container))
    if lead_blocks:
        scores[max(lead_blocks, key=lambda lead: lead[0])[1]] *= HEADLINE_FACTOR
    best = max(scores, key=scores.get, default=scope)
    core_elements = [best]
    if best is not scope and (best.classes or best.tag == "section"):
        core_elements = [
            e
            for e in page.elements
            if e.parent is best.parent
            and (e.tag, e.classes) == (best.tag, best.classes)
        ]
    return {
        index
        for element in core_elements
        for index in range(element.first, element.stop)
    }


def compute_block_evidence(page: Page) -> list[BlockEvidence]:
    """Compute the shape features and markup log-odds of each block, before smoothing across neighbors."""
    elements, blocks, _ = page
    is_boilerplate = _flag_boilerplate_blocks(elements, blocks)
    headline = _find_headline(page, is_boilerplate)
    article = _find_enclosing_article(page, headline)
    if article and is_boilerplate[headline]:
        is_boilerplate = _flag_boilerplate_blocks(elements, blocks, article)
    for index in [
        *_find_labelled_boilerplate(blocks),
        *_find_comment_blocks(page, article, is_boilerplate),
    ]:
        is_boilerplate[index] = True
    prose_lengths = (
        0 if flagged else len(block.text) - block.link_chars
        for block, flagged in zip(blocks, is_boilerplate)
    )
    prose_sums = list(accumulate(prose_lengths, initial=0))
    landmark = _find_content_landmark(elements, prose_sums, article)
    core_blocks = _find_core_blocks(page, landmark or elements[0], prose_sums, headline)

    def get_markup_odds(index: int) -> float:
        if is_boilerplate[index]:
            return IN_BOILERPLATE
        in_landmark = landmark and landmark.first <= index < landmark.stop
        if in_landmark and landmark.tag == "article":
            return IN_ARTICLE
        if _COPYRIGHT_RE.match(blocks[index].text):
            return IN_BOILERPLATE
        if in_landmark:
            return IN_LANDMARK
        return OUTSIDE_LANDMARK if landmark and index != headline else 0.0

    # The sum over a range of blocks is positive if its link density exceeds 80%.
    link_excess_sums = list(
        accumulate(
            (5 * block.link_chars - 4 * len(block.text) for block in blocks), initial=0
        )
    )

    def get_shape_features(index: int, block: Block) -> tuple[float, ...]:
        tag = block.element.tag
        container = block.element.parent or block.element
        return (
            1.0,
            log(len(block.text) / 80),
            block.link_chars / len(block.text),
            container.stop - container.first > 1
            and _sum_over_element(link_excess_sums, container) > 0,
            block.text.endswith(SENTENCE_ENDS),
            index in core_blocks,
            tag in PARAGRAPH_TAGS and tag != "li",
            index == headline,
        )

    return [
        BlockEvidence(get_shape_features(index, block), get_markup_odds(index))
        for index, block in enumerate(blocks)
    ]


def _tree_proximity(a: Element, b: Element) -> float:
    """Return 1 for the same element or siblings, halved for each additional step between them in the DOM tree."""
    for steps in range(6):
        if a is b:
            return 0.5 ** max(steps - 2, 0)
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
    return 0.0


def _iter_block_affinities(
    blocks: list[Block], evidence: list[BlockEvidence]
) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges joining each block to the previous one and to its last sibling of the same tag and classes.

    Blocks flagged as boilerplate are skipped so that an ad does not disconnect the paragraphs around it.
    """
    previous, last_index_by_key = None, {}
    for index, block in enumerate(blocks):
        if evidence[index].markup_odds == IN_BOILERPLATE:
            continue
        element = block.element
        if previous is not None:
            yield previous, index, _tree_proximity(blocks[previous].element, element)
        sibling_key = element.parent, element.tag, element.classes
        if sibling_key in last_index_by_key:
            yield last_index_by_key[sibling_key], index, 0.5
        previous = last_index_by_key[sibling_key] = index


def extract_page_text(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    """Return the text of a page's content blocks, one block per line."""
    page = parse_page(html)
    blocks = page.blocks
    evidence = compute_block_evidence(page)
    terminal_capacities = [
        round(_CAPACITY_SCALE * classifier.odds(block_evidence))
        for block_evidence in evidence
    ]
    edges = (
        (a, b, round(_CAPACITY_SCALE * classifier.smoothness * affinity))
        for a, b, affinity in _iter_block_affinities(blocks, evidence)
    )
    return "\n".join(
        block.text
        for block, is_content in zip(
            blocks, min_cut_source_side(terminal_capacities, edges)
        )
        if is_content
    )


def fit_block_classifier(
    pages: DataFrame, max_fit_pages: int = 2_000, max_fit_blocks: int = 50_000
) -> BlockClassifier:
    """Fit the shape weights on a crawl, using its markup as weak labels (inside the article or marked as boilerplate).

    The fitted weights generalize to pages without such markup. About `max_fit_pages` pages and at most
    `max_fit_blocks` of their distinct blocks are sampled by hash. If no blocks are labelled, the defaults are kept.
    """

    def extract_labelled_blocks(batch: pa.RecordBatch) -> Columns:
        evidence = (
            item
            for html in arrays.to_list(batch["html"])
            for item in compute_block_evidence(parse_page(html))
        )
        rows = [
            (*shape, odds == IN_ARTICLE)
            for shape, odds in evidence
            if odds in (IN_ARTICLE, IN_BOILERPLATE)
        ]
        return list(np.array(rows, float).reshape(-1, len(SHAPE_FEATURES) + 1).T)

    sample_modulus = pages.count() // max_fit_pages + 1
    sampled_pages = pages.select(sanitize_text("html").alias("html")).filter(
        pmod(xxhash64("html"), lit(sample_modulus)) == 0
    )
    schema = ", ".join(f"{name} double" for name in (*SHAPE_FEATURES, "label"))
    blocks = map_slices(
        sampled_pages.distinct(), "html", extract_labelled_blocks, schema
    ).distinct()
    sample = blocks.orderBy(xxhash64(*blocks.columns)).limit(max_fit_blocks).collect()
    rows = np.array(sample, float).reshape(-1, len(blocks.columns))
    # Labels come only from pages with good markup, so regularization towards the defaults scales with the sample size.
    weights = fit_logistic(
        rows[:, :-1], rows[:, -1], DEFAULT_WEIGHTS, pull=1 + len(rows) / 50
    )
    return BlockClassifier(weights)


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add the main `text` extracted from each full `html` document, and its length in code points as `n_chars`.

    Blocks keep their order and are joined by a single newline. Null or empty HTML and pages without content produce
    an empty string. Every input row, including duplicates, produces one output row, and the new columns overwrite
    existing columns of the same name. No shuffle is required.
    """

    def extract_batch(documents: pa.Array) -> Columns:
        texts = [
            extract_page_text(html, classifier) for html in arrays.to_list(documents)
        ]
        return texts, list(map(len, texts))

    return with_arrow_columns(
        pages, sanitize_text("html"), extract_batch, "text string, n_chars bigint"
    )
