"""Extract the main text of web pages with two-pass, rule-based block classification (no shuffle).

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The
first pass classifies each block by its length, link density, stop-word density and markup. The
second pass resolves ambiguous blocks using the labels of their nearest good or bad neighbours.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.functions.columns import ColumnOrName
from postlytics.llm.batches import as_list, map_texts
from postlytics.llm.html_blocks import Block, extract_blocks
from postlytics.llm.words import STOP_WORDS

_COMMENTS_HEADING = re.compile(
    r"[\d ]*(?:(?:readers?'? |leave an? )?(?:comments?|responses|replies|reply)"
    r"|(?:leser)?kommentare?|commentaires?|comentarios?)[\d ():]*",
    re.IGNORECASE,
)


class BlockLabel(Enum):
    """Block classification. ``LIKELY`` and ``SHORT`` blocks are resolved in the second pass."""

    GOOD = "good"
    BAD = "bad"
    LIKELY = "likely"
    SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """Block thresholds. Lengths are in characters; densities are fractions of characters or words."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.35
    max_article_link_density: float = 0.7
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def main_text(html: ColumnOrName, rules: BlockRules = BlockRules()) -> Column:
    """Return a page's content blocks, one per line; empty if the page is null or has none."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page, rules) for page in as_list(pages)], pa.string()
        )

    return map_texts(html, lambda: extract_batch, "string")


def extract_pages(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace ``html`` with ``text`` and ``n_chars``, overwriting any columns with those names.

    All rows are preserved, including duplicates and rows containing nulls.
    """
    extracted = pages.withColumn("text", main_text("html", rules)).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(html: str, rules: BlockRules) -> str:
    """Extract the main text of a single page. See ``main_text``."""
    blocks = extract_blocks(html)
    has_article_markup = any(block.in_article for block in blocks)
    labels = [classify_block(block, rules, has_article_markup) for block in blocks]
    if BlockLabel.GOOD not in labels:
        labels = [
            BlockLabel.GOOD if label is BlockLabel.LIKELY else label for label in labels
        ]
    labels = _exclude_comment_section(blocks, labels)
    keep_mask = resolve_labels_by_context(
        labels if has_article_markup else _relabel_by_main_container(blocks, labels)
    )
    return "\n".join(
        block.text for block, is_good in zip(blocks, keep_mask, strict=True) if is_good
    )


def classify_block(
    block: Block, rules: BlockRules, has_article_markup: bool
) -> BlockLabel:
    """Classify a block independently of its neighbours (first pass).

    If the markup identifies the article, blocks inside it skip the stop-word check, which preserves
    lists, tables and other languages. Blocks outside it are dropped regardless of their content.
    """
    length = len(block.text)
    link_density = block.link_chars / length
    if block.is_furniture or has_article_markup and not block.in_article:
        return BlockLabel.BAD
    if block.in_article:
        if link_density > rules.max_article_link_density:
            return BlockLabel.BAD
        return (
            BlockLabel.GOOD
            if link_density <= rules.max_link_density
            else BlockLabel.SHORT
        )
    if (
        link_density > rules.max_link_density
        or "©" in block.text
        and length < rules.long_length
    ):
        return BlockLabel.BAD
    if length < rules.short_length:
        return BlockLabel.LIKELY if block.heading else BlockLabel.SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(".,;:!?") in rules.stop_words for word in words
    ) / len(words)
    if length >= rules.long_length:
        return (
            BlockLabel.GOOD
            if stop_density >= rules.high_stop_density
            else BlockLabel.LIKELY
        )
    return (
        BlockLabel.LIKELY
        if stop_density >= rules.low_stop_density
        else BlockLabel.SHORT
    )


def resolve_labels_by_context(labels: list[BlockLabel]) -> list[bool]:
    """Return whether to keep each block (second pass). Page boundaries count as boilerplate.

    A ``LIKELY`` block is kept if the nearest resolved block on either side is ``GOOD``. A ``SHORT``
    block is kept only if the nearest resolved blocks on both sides are.
    """
    for pending_label, combine in ((BlockLabel.LIKELY, any), (BlockLabel.SHORT, all)):
        neighbour_flags = zip(
            _previous_decided_is_good(labels),
            _previous_decided_is_good(labels[::-1])[::-1],
            strict=True,
        )
        inherited = (
            BlockLabel.GOOD if combine(flags) else BlockLabel.BAD
            for flags in neighbour_flags
        )
        labels = [
            new if old is pending_label else old for old, new in zip(labels, inherited)
        ]
    return [label is BlockLabel.GOOD for label in labels]


def _previous_decided_is_good(labels: list[BlockLabel]) -> list[bool]:
    def forward_fill(was_good: bool, label: BlockLabel) -> bool:
        return label is BlockLabel.GOOD or was_good and label is not BlockLabel.BAD

    return list(accumulate(labels, forward_fill, initial=False))[:-1]


def _exclude_comment_section(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """Label the first comments heading after the article starts, and all later blocks, as ``BAD``."""
    article_started = False
    for index, (block, label) in enumerate(zip(blocks, labels, strict=True)):
        is_heading = block.heading and not block.is_furniture
        if article_started and is_heading and _COMMENTS_HEADING.fullmatch(block.text):
            return labels[:index] + [BlockLabel.BAD] * (len(labels) - index)
        article_started |= label is BlockLabel.GOOD and not block.heading
    return labels


def _relabel_by_main_container(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[BlockLabel]:
    """Relabel a page without article markup using the element that contains most of its prose.

    That element's ambiguous paragraphs become ``GOOD`` regardless of length. Blocks outside it
    become ``BAD``, except for a preceding title. Labels are unchanged if no element dominates.
    """
    prose_chars, n_paragraphs = Counter(), Counter()
    for block, label in zip(blocks, labels, strict=True):
        prose_chars[block.container] += len(block.text) * (
            label in (BlockLabel.GOOD, BlockLabel.LIKELY)
        )
        n_paragraphs[block.container] += label is not BlockLabel.BAD
    main_container = max(prose_chars, key=prose_chars.get, default=None)
    if (
        main_container is None
        or n_paragraphs[main_container] < 2
        or 2 * prose_chars[main_container] <= prose_chars.total()
    ):
        return labels
    # Treat sibling elements of the same kind as sections of one article.
    sections = [
        container
        for container in prose_chars
        if prose_chars[container] and main_container.is_like(container)
    ]
    start = min(s.first_block for s in sections)
    end = max(s.end_block for s in sections)

    def relabel(index: int, block: Block, label: BlockLabel) -> BlockLabel:
        if not start <= index < end:
            return label if index < start and block.heading == "h1" else BlockLabel.BAD
        return (
            BlockLabel.GOOD
            if label is not BlockLabel.BAD and main_container.is_like(block.container)
            else label
        )

    return list(map(relabel, range(len(blocks)), blocks, labels))
