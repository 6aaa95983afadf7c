"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A classifier uses text features and page layout to compute each block's log-odds of being content.
These set the block's source and sink capacities. Smoothness edges connect blocks that are adjacent
on the page or in the element tree, so the minimum cut tends to give an ambiguous block the same
label as its neighbours.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from hireloom.llm.fitting import fit_logistic, sample_training_rows
from hireloom.llm.html_blocks import HEADINGS, Block, Element, Page, parse_page
from hireloom.llm.mincut import min_cut_labels
from hireloom.llm.tasks import make_text_udf

# Means and standard deviation of the Gaussian prior on the block feature weights.
PRIOR_WEIGHTS = {
    "constant": -0.3,
    "link_share": -7.0,
    "log_length": 0.4,
    "prose_tag": 0.7,
    "ends_sentence": 0.5,
    "notice_wording": -3.0,
}
PRIOR_STDDEV = 1.5
MAX_TRAINING_PAGES = 500

# Layout log-odds for blocks in boilerplate, or inside or outside the main region. A region declared
# in the markup has a higher weight than one inferred from text density.
BOILERPLATE_WEIGHT = -12.0
DECLARED_REGION_WEIGHT = 4.0
DENSE_REGION_WEIGHT = 3.0
TITLE_WEIGHT = 6.0
BYLINE_WEIGHT = -7.0
# In a region that mostly uses paragraphs, bare text in a `div` is treated as inserted content, such
# as an advert.
INSERT_WEIGHT = -7.0

# Penalty for labelling adjacent siblings differently. It decreases with tree distance.
SMOOTHNESS_WEIGHT = 1.2
MAX_TREE_DISTANCE = 12
CAPACITY_SCALE = 1000

PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}
SENTENCE_END = re.compile(r"[.!?。！？]['\")”»]?$")
MAX_HEADING_CHARS = 80
MAX_NOTICE_CHARS = 200
NOTICE_PATTERN = re.compile(
    r"©|\b(?:all rights reserved|advertisement|sponsored|uses? cookies|privacy policy|subscribe"
    r"|sign up|log in|share this|read more|leave a (?:comment|reply))\b",
    re.IGNORECASE,
)
# Headings that precede containers of reader comments or related articles.
APPENDIX_HEADING = re.compile(
    r"[\d\W]*(?:(?:reader )?comments?|comentarios?|commentaires?|kommentare?|replies|responses"
    r"|related(?: articles| posts| stories)?|you (?:may|might) also like)[\d\W]*",
    re.IGNORECASE,
)
BOX_TAGS = {"div", "dl", "form", "ol", "section", "ul"}


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Return `page_id`, `url` and `text`, with one line per content block in the full `html`.

    If `weights` is omitted, they are fitted on `pages` with `fit_block_classifier`.

    Null, empty and boilerplate-only pages produce empty text. A block is dropped if both labels
    have equal cost. Rows with null or duplicate IDs or URLs are still processed. Other columns are
    ignored, and empty input produces no rows.
    """
    weights = fit_block_classifier(pages) if weights is None else list(weights)

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    text = make_text_udf(pages.sparkSession, extract, "string")("html")
    return pages.select("page_id", "url", text.alias("text"))


def fit_block_classifier(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> list[float]:
    """Fit the block feature weights on a sample of about `max_pages` pages.

    Labels come from pages that declare their main region: blocks inside it are positive, and
    boilerplate blocks are negative. Falls back to `PRIOR_WEIGHTS` if either class is missing.
    """

    def build_examples(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_iter_training_examples(parse_page(html)))
                for html in htmls.to_pylist()
            ]
        )

    examples_col = make_text_udf(
        pages.sparkSession, build_examples, "array<array<double>>"
    )("html")
    sample = sample_training_rows(pages, "page_id", max_pages).select(
        explode(examples_col).alias("example")
    )
    # Safe to collect: rounding limits the distinct feature vectors to a few tens of thousands.
    example_counts = sorted(sample.groupBy("example").count().collect())
    table = np.array([[count, *example] for example, count in example_counts])
    if {example[0] for example, _ in example_counts} != {0, 1}:
        return list(PRIOR_WEIGHTS.values())
    counts = table[:, 0]
    labels = table[:, 1].astype(int)
    features = table[:, 2:]
    balanced_weights = counts / (2 * np.bincount(labels, counts)[labels])
    return fit_logistic(
        features, labels, balanced_weights, [*PRIOR_WEIGHTS.values()], PRIOR_STDDEV
    ).tolist()


def extract_page_text(
    html: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> str:
    """Return the text of a page's content blocks, joined by newlines."""
    page = parse_page(html)
    layout = _Layout(page)
    log_odds = (
        layout.log_odds(block)
        + sum(w * x for w, x in zip(weights, _block_features(block), strict=True))
        for block in page.blocks
    )
    gains = [round(CAPACITY_SCALE * value) for value in log_odds]
    labels = min_cut_labels(gains, _smoothness_edges(page.blocks))
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


class _Layout:
    """Identifies a page's boilerplate elements and main content region."""

    def __init__(self, page: Page):
        self._page = page
        self._titled = self._ancestors(
            {e for e in page.elements if e.tag in ("h1", "main") or e.role == "main"}
        )
        self.furniture = self._descendants(self._furniture_roots() | self._appendices())
        blocks = [block for block in page.blocks if block.element not in self.furniture]
        self._beside_title = {b.element.parent for b in blocks if b.element.tag == "p"}
        self._beside_title &= {
            b.element.parent for b in blocks if b.element.tag == "h1"
        }
        declared_region = self._declared_region(blocks)
        self.is_declared = bool(declared_region)
        self.region = self._descendants(declared_region or self._densest_region(blocks))
        self._headers = self._descendants(
            {e for e in page.elements if e.tag == "header"}
        )
        chars_by_tag = Counter()
        for block in blocks:
            chars_by_tag[block.element.tag] += len(block.text) * (
                block.element in self.region
            )
        self._in_paragraphs = chars_by_tag["p"] > 3 * chars_by_tag["div"]

    def log_odds(self, block: Block) -> float:
        element = block.element
        if element in self.furniture:
            return BOILERPLATE_WEIGHT
        score = DECLARED_REGION_WEIGHT if self.is_declared else DENSE_REGION_WEIGHT
        score = score if element in self.region else -score
        if element.tag in HEADINGS:
            return score + TITLE_WEIGHT * _matches_title(block.text, self._page.title)
        if element in self._headers:
            return score + BYLINE_WEIGHT
        is_insert = (
            self._in_paragraphs
            and element.tag == "div"
            and element.parent in self.region
        )
        return score + INSERT_WEIGHT * is_insert

    def _furniture_roots(self) -> set[Element]:
        """Return the elements marked as boilerplate, excluding whole-page wrappers."""
        prose_chars = self._prose(self._page.blocks)
        total_chars = prose_chars[self._page.elements[0]]

        def is_page_wrapper(element: Element) -> bool:
            if element.tag == "form" and prose_chars[element] > max(
                0.9 * total_chars, 2 * MAX_NOTICE_CHARS
            ):
                return True
            is_container = element.tag in ("article", "div", "form", "section")
            has_most_text = prose_chars[element] > max(
                0.5 * total_chars, MAX_HEADING_CHARS
            )
            return is_container and has_most_text and element in self._titled

        return {
            e for e in self._page.elements if e.furniture and not is_page_wrapper(e)
        }

    def _appendices(self) -> set[Element]:
        """Return each `APPENDIX_HEADING` directly followed by containers, plus those containers."""
        candidates = {
            block.element
            for block in self._page.blocks
            if block.element.tag in HEADINGS
            and block.element not in self._titled
            and APPENDIX_HEADING.fullmatch(block.text)
        }
        appendices, last_child = set(), {}
        for element in self._page.elements if candidates else ():
            prev_sibling = last_child.get(element.parent)
            if (
                prev_sibling in candidates
                and element.tag in BOX_TAGS
                and element not in self._titled
            ):
                appendices.update((prev_sibling, element))
                candidates.add(element)
            last_child[element.parent] = element
        return appendices

    def _declared_region(self, blocks: list[Block]) -> set[Element]:
        """Return the largest non-teaser `article`, falling back to the titled part of `main`."""
        prose_chars = self._prose(blocks)
        min_chars = 0.3 * prose_chars[self._page.elements[0]]
        for tag in ("article", "main"):
            tagged = (
                e
                for e in self._page.elements
                if tag in (e.tag, e.role) and prose_chars[e] > 0
            )
            if candidates := [
                e for e in tagged if e in self._titled or prose_chars[e] >= min_chars
            ]:
                best = max(
                    candidates, key=lambda e: (e in self._titled, prose_chars[e])
                )
                region = self._descendants({best})
                if tag == "article":
                    return region
                densest = self._densest_region(
                    [b for b in blocks if b.element in region]
                )
                return densest if densest & self._beside_title else region
        return set()

    def _densest_region(self, blocks: list[Block]) -> set[Element]:
        """Return the element with the highest text density score and its same-class siblings."""
        scores = Counter()
        for block in blocks:
            element = (
                block.element.parent
                if block.element.tag in PROSE_TAGS
                else block.element
            )
            for weight in (1.0, 0.7, 0.3):
                if element is not None:
                    scores[element] += weight * len(block.text) * (1 - block.link_share)
                    element = element.parent
        if not scores:
            return set()
        best = max(
            scores, key=lambda e: scores[e] * (4 if e in self._beside_title else 1)
        )
        sibling_key = (best.parent, best.tag, best.names)
        return {best} | {
            e
            for e in scores
            if best.names and (e.parent, e.tag, e.names) == sibling_key
        }

    def _prose(self, blocks: list[Block]) -> Counter:
        """Count the non-link characters in each element's subtree."""
        prose_chars = Counter()
        for block in blocks:
            prose_chars[block.element] += len(block.text) * (1 - block.link_share)
        for element in reversed(self._page.elements[1:]):
            if element in prose_chars:
                prose_chars[element.parent] += prose_chars[element]
        return prose_chars

    def _descendants(self, elements: set[Element]) -> set[Element]:
        elements.update(e for e in self._page.elements if e.parent in elements)
        return elements

    def _ancestors(self, elements: set[Element]) -> set[Element]:
        elements.update(
            e.parent for e in reversed(self._page.elements[1:]) if e in elements
        )
        return elements


def _matches_title(heading: str, title: str) -> bool:
    """Check for a substantial substring match, allowing for an added site name or truncation."""
    shorter, longer = sorted((heading, title), key=len)
    return shorter in longer and len(shorter) > 0.4 * len(longer)


def _block_features(block: Block) -> tuple[float, ...]:
    """Return the block's feature vector in `PRIOR_WEIGHTS` order."""
    text = block.text
    return (
        1.0,
        round(block.link_share, 1),
        round(log1p(len(text)) - 4, 1),
        float(block.element.tag in PROSE_TAGS),
        float(bool(SENTENCE_END.search(text[-2:]))),
        float(len(text) <= MAX_NOTICE_CHARS and bool(NOTICE_PATTERN.search(text))),
    )


def _iter_training_examples(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield `(label, *features)` for each block that can be labelled from the page's markup."""
    layout = _Layout(page)
    for block in page.blocks if layout.is_declared else ():
        if block.element in layout.furniture or block.element in layout.region:
            yield float(block.element not in layout.furniture), *_block_features(block)


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to its predecessor and, if different, its previous sibling."""
    max_capacity = SMOOTHNESS_WEIGHT * CAPACITY_SCALE
    last_child = {}
    for idx, block in enumerate(blocks):
        if idx:
            distance = _tree_distance(blocks[idx - 1].element, block.element)
            yield idx - 1, idx, round(max_capacity / max(1, distance - 1))
        sibling_idx = last_child.get(block.element.parent, idx - 1)
        if sibling_idx < idx - 1:
            yield sibling_idx, idx, round(max_capacity / 2)
        last_child[block.element.parent] = idx


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
