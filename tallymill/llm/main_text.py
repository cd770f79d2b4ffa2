"""Extract the main text of web pages with a two-pass, rule-based text block classifier.

The first pass classifies each block independently by stop-word density, length and link density.
The second resolves ambiguous blocks from their nearest good or bad neighbours. The algorithm
follows Pomikalek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). Reader
comments and notices also look like prose, so the surrounding markup is used as well: blocks in the
page frame are excluded and article blocks are promoted. Being outside the article is not penalised.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallymill.llm.batches import map_column_batches
from tallymill.llm.html_blocks import TextBlock, extract_text_blocks

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i if in is it its not of on or
    she that the their there they this to was we were which will with would you

    à au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous ou par pas
    plus pour que qui sa se son sont sur un une vous

    aber als auch auf aus bei das dass dem den der des die ein eine er es für hat im in ist mit
    nach nicht sich sie sind und von war werden wie wir zu

    al como con de del el en es esta este ha la las lo los más no o para pero por que se sin su
    sus un una y
    """.split())

# Article container scoring: the weight of non-prose text and the boost for containing a headline.
_OTHER_TEXT_WEIGHT = 0.25
_HEADLINE_FACTOR = 4

_HEADLINE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:title|headline)(?![a-z])", re.IGNORECASE
)


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters, and densities are fractions of a block's words or characters.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.20
    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    stop_words: frozenset[str] = STOP_WORDS


def extract_page_texts(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text of each row's full `html` as (`page_id`, `url`, `text`, `n_chars`).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A page that is null, empty or has no main text yields an empty string. Rows are
    processed independently, so duplicate rows and null ids or URLs pass through.
    """

    def extract_batch(batch: pa.Array) -> list:
        return [[extract_main_text(html or "", rules) for html in batch.tolist()]]

    extracted = map_column_batches(
        pages.select("page_id", "url", "html"), "html", extract_batch, "text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of one page.

    Both passes run over all blocks; the detected article only adjusts the first-pass labels.
    """
    blocks = extract_text_blocks(html)
    labels = reclassify_by_neighbours(
        _apply_article_hints(
            blocks, [classify_block(block, rules) for block in blocks], rules
        )
    )
    good_blocks = (
        block for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    )
    return "\n".join(block.text for block in good_blocks if not block.in_frame)


def classify_block(block: TextBlock, rules: BlockRules) -> BlockLabel:
    """Classify a block independently of its neighbours (first pass)."""
    if block.in_frame or block.link_density > rules.max_link_density:
        return BlockLabel.BAD
    if block.heading_level:
        return BlockLabel.NEAR_GOOD
    if len(block.text) < rules.short_length:
        is_headline = block.path and _HEADLINE_NAME_PATTERN.search(block.path[-1])
        return BlockLabel.NEAR_GOOD if is_headline else BlockLabel.SHORT
    density = _stop_word_density(block, rules)
    if density >= rules.high_stop_density and len(block.text) > rules.long_length:
        return BlockLabel.GOOD
    if density >= rules.low_stop_density:
        return BlockLabel.NEAR_GOOD
    return BlockLabel.BAD if len(block.text) > rules.long_length else BlockLabel.SHORT


def reclassify_by_neighbours(labels: Sequence[BlockLabel]) -> list[BlockLabel]:
    """Resolve ambiguous labels to good or bad based on their neighbours (second pass).

    Near-good blocks are resolved first and need one good neighbour; short blocks then need two.
    Neighbours are the nearest good or bad blocks, and page boundaries count as bad.
    """
    for ambiguous, predicate in ((BlockLabel.NEAR_GOOD, any), (BlockLabel.SHORT, all)):
        neighbour_flags = zip(
            _follows_good_block(labels), _follows_good_block(labels[::-1])[::-1]
        )
        labels = [
            (
                label
                if label is not ambiguous
                else BlockLabel.GOOD if predicate(flags) else BlockLabel.BAD
            )
            for label, flags in zip(labels, neighbour_flags)
        ]
    return list(labels)


def _follows_good_block(labels: Iterable[BlockLabel]) -> list[bool]:
    flags, last_resolved = [], BlockLabel.BAD
    for label in labels:
        flags.append(last_resolved is BlockLabel.GOOD)
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            last_resolved = label
    return flags


def _stop_word_density(block: TextBlock, rules: BlockRules) -> float:
    words = block.text.lower().split()
    return sum(word.strip(".,;:!?()\"'") in rules.stop_words for word in words) / len(
        words
    )


def _apply_article_hints(
    blocks: Sequence[TextBlock], labels: Sequence[BlockLabel], rules: BlockRules
) -> list[BlockLabel]:
    """Return a copy of `labels` with the article's blocks promoted.

    Stop-word density is unreliable if it marks no article block as good, or more as bad than good:
    the article may be a table or in another language. In that case only link density is used.
    """
    adjusted = list(labels)
    article_indices = [
        i
        for i in _find_article_blocks(blocks, labels)
        if blocks[i].link_density <= rules.max_article_link_density
        or blocks[i].heading_level == 1
    ]
    if not article_indices:
        return adjusted
    # Leave ads inside the article ambiguous so they don't act as bad neighbours to adjacent text.
    for i in range(article_indices[0], article_indices[-1]):
        if blocks[i].in_frame:
            adjusted[i] = BlockLabel.SHORT
    counts = Counter(
        labels[i]
        for i in article_indices
        if blocks[i].link_density <= rules.max_link_density
    )
    is_prose = counts[BlockLabel.GOOD] >= max(counts[BlockLabel.BAD], 1)
    for i in article_indices:
        adjusted[i] = (
            _promote_label(blocks[i], labels[i], rules) if is_prose else BlockLabel.GOOD
        )
    return adjusted


def _promote_label(
    block: TextBlock, label: BlockLabel, rules: BlockRules
) -> BlockLabel:
    """Promote an article block's label so that it needs one fewer good neighbour.

    Long text without stop words stays bad.
    """
    if label is not BlockLabel.BAD:
        return BlockLabel.NEAR_GOOD if label is BlockLabel.SHORT else BlockLabel.GOOD
    if block.heading_level == 1:
        return BlockLabel.GOOD
    density = _stop_word_density(block, rules)
    if len(block.text) <= rules.long_length or density >= rules.low_stop_density:
        # The block failed only on link density, and links in an article may be citations.
        return BlockLabel.NEAR_GOOD
    return BlockLabel.SHORT if density else BlockLabel.BAD


def _find_article_blocks(
    blocks: Sequence[TextBlock], labels: Sequence[BlockLabel]
) -> list[int]:
    """Return the indices of the blocks that likely belong to the page's article, if any.

    Use the article markup unless it contains only teasers and the prose is elsewhere. Otherwise,
    fall back to the container with the highest prose score, containers with the same path, their
    descendants, and any other container with a good block.
    """
    candidates = {i: block for i, block in enumerate(blocks) if not block.in_frame}
    good_blocks = [
        block for i, block in candidates.items() if labels[i] is BlockLabel.GOOD
    ]
    headlines = [block for block in candidates.values() if block.heading_level == 1]
    if any(
        block.in_article for block in good_blocks + headlines or candidates.values()
    ):
        return [i for i, block in candidates.items() if block.in_article]

    prose_scores: Counter[tuple[str, ...]] = Counter()
    for i, block in candidates.items():
        weight = (
            1
            if labels[i] in (BlockLabel.GOOD, BlockLabel.NEAR_GOOD)
            else _OTHER_TEXT_WEIGHT
        )
        prose_scores[block.path] += weight * len(block.text) * (1 - block.link_density)
    block_counts = Counter(block.path for block in candidates.values())
    for path in {block.path for block in headlines}:
        prose_scores[path] *= _HEADLINE_FACTOR if block_counts[path] > 1 else 1
    main_path = max(prose_scores, key=prose_scores.get, default=())
    paths = {
        path
        for path in prose_scores
        if main_path and path[: len(main_path)] == main_path
    }
    paths |= {block.path for block in good_blocks if block.path}
    return [i for i, block in candidates.items() if block.path in paths]
