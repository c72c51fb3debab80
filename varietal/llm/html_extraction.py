"""Extract the main text of web pages with a two-pass block classifier (after Pomikálek, 2011).

The first pass labels each block by its link density, length and stop-word density. The second
resolves undecided blocks using the labels of their nearest decided neighbours. Pages are processed
independently, so extraction runs in the scan tasks without a shuffle.
"""

from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import Column

from varietal.llm.html_blocks import HEADING_TAGS, Block, parse_blocks
from varietal.llm.text_batches import map_texts

# The most common function words in English, German, French and Spanish, two lines per language.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he his i in is it its not of on or she
    that the their they this to was we were which will with you
    auch auf aus das dass dem den der des die ein eine er es für hat ich im in ist mit nach nicht
    sich sie sind und von war wie wird zu
    au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour
    que qui se son sont sur un une
    al como con de del el en es esta la las lo los más no o para pero por que se si su sus un una
    y ya""".split()
)


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the first pass. The default densities assume a short stop-word list."""

    stop_words: frozenset[str] = STOP_WORDS
    max_link_density: float = 0.5
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2


class BlockLabel(Enum):
    """First-pass label of a block. GOOD and BAD are final; the second pass resolves the others."""

    GOOD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()
    DOUBTFUL = auto()
    BAD = auto()


def extract_main_text(
    html: Column | str = "html", thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Extract the content blocks of a page of any length and join them with spaces, in page order.

    Null, empty and textless pages return an empty string, and malformed HTML is parsed best-effort.
    As a column expression, this does not affect ids, duplicate rows or other columns.
    """

    def extract_batch(pages: pa.Array) -> list[str]:
        content_blocks = (
            select_content_blocks(parse_blocks(page.as_py()), thresholds)
            for page in pages
        )
        return [" ".join(block.text for block in blocks) for blocks in content_blocks]

    return map_texts(html, extract_batch, "string")


def select_content_blocks(
    blocks: list[Block], thresholds: BlockThresholds
) -> list[Block]:
    """Run both passes on a page's blocks and return those classified as content.

    Article markup is only a hint for undecided blocks. A block with no decided neighbour falls back
    to the boundary label. An article boundary counts as good for blocks inside the article. A page
    boundary counts as good if the page has no GOOD block, and as bad otherwise.
    """
    labels = [classify_block(block, thresholds) for block in blocks]
    edge_flags = _edge_is_good_flags(blocks, labels)
    before = _nearest_decided_neighbours(blocks, labels, edge_flags)
    after = _nearest_decided_neighbours(blocks[::-1], labels[::-1], edge_flags[::-1])[
        ::-1
    ]
    trust_article = not _article_is_teaser(blocks, labels)
    labeled = zip(blocks, labels, before, after)
    return [
        block
        for block, *context in labeled
        if _is_good_in_context(block, *context, trust_article)
    ]


def classify_block(block: Block, thresholds: BlockThresholds) -> BlockLabel:
    """Classify a block without considering its neighbours."""
    if block.link_density > thresholds.max_link_density or (
        "©" in block.text and not block.in_article
    ):
        return BlockLabel.BAD
    if len(block.text) < thresholds.short_chars:
        return BlockLabel.SHORT
    words = block.text.lower().split()
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        stop_density >= thresholds.high_stop_density
        and len(block.text) >= thresholds.long_chars
    ):
        return BlockLabel.GOOD
    if stop_density >= thresholds.low_stop_density:
        return BlockLabel.NEARLY_GOOD
    # Low density is inconclusive in an article: tables, code and other languages lack stop words.
    return BlockLabel.DOUBTFUL if block.in_article else BlockLabel.BAD


@dataclass(frozen=True)
class _Neighbour:
    is_good: bool
    parent: int | None = None
    in_article: bool = False


def _edge_is_good_flags(blocks: list[Block], labels: list[BlockLabel]) -> list[bool]:
    no_good_blocks = BlockLabel.GOOD not in labels
    has_article = any(block.in_article for block in blocks)
    # If the page has an article, don't keep short blocks outside it (such as 'Log in') just
    # because there are no GOOD blocks.
    return [
        block.in_article
        or (no_good_blocks and not (has_article and label is BlockLabel.SHORT))
        for block, label in zip(blocks, labels)
    ]


def _article_is_teaser(blocks: list[Block], labels: list[BlockLabel]) -> bool:
    """Check whether all GOOD blocks are outside the article and together have more text than it."""
    good_blocks = [
        block for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    ]
    if any(block.in_article for block in good_blocks):
        return False
    article_chars = sum(len(block.text) for block in blocks if block.in_article)
    return sum(len(block.text) for block in good_blocks) > article_chars


def _nearest_decided_neighbours(
    blocks: list[Block], labels: list[BlockLabel], edge_flags: list[bool]
) -> list[_Neighbour]:
    neighbours, nearest = [], None
    for block, label, edge_is_good in zip(blocks, labels, edge_flags):
        at_edge = nearest is None or (block.in_article and not nearest.in_article)
        neighbours.append(_Neighbour(edge_is_good) if at_edge else nearest)
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            nearest = _Neighbour(
                label is BlockLabel.GOOD, block.parent, block.in_article
            )
    return neighbours


def _is_good_in_context(
    block: Block,
    label: BlockLabel,
    before: _Neighbour,
    after: _Neighbour,
    trust_article: bool,
) -> bool:
    if label in (BlockLabel.GOOD, BlockLabel.BAD):
        return label is BlockLabel.GOOD
    if before.is_good == after.is_good:
        return before.is_good
    # Between a good and a bad neighbour, keep a SHORT or DOUBTFUL block only with another signal.
    is_sibling = block.parent == (before if before.is_good else after).parent
    is_content_heading = block.tag in HEADING_TAGS and after.is_good
    in_trusted_article = block.in_article and trust_article
    return (
        label is BlockLabel.NEARLY_GOOD
        or in_trusted_article
        or is_content_heading
        or is_sibling
    )
