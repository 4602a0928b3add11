"""Extract the main text from web pages with a two-pass, rule-based block classifier."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.columns import text_of, with_arrow_columns
from shoptrail.llm.html_blocks import (
    ARTICLE,
    HEADINGS,
    HINTED,
    MAIN,
    Block,
    mark_content_wrappers,
    extract_blocks,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his if in is it its not of on or
    our she so that the their there they this to was we were when which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht
    sich sie sind und von war wie wird zu zum
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se son sont
    sur un une
    al como con del el ha las lo los más no o para pero por su sus una y
    """.split())


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters, and densities are fractions from 0 to 1."""

    short_length: int = 70
    long_length: int = 200
    min_stop_word_density: float = 0.15
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), *, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``. Does not shuffle.

    Each page is split into blocks. Scripts, hidden elements and anything marked up as a menu, header, footer,
    sidebar, notice, advert, form or comment are dropped. If an element or the headline identifies the article,
    everything outside it is dropped too. The first pass classifies unambiguous blocks by link density, length and
    stop-word density. The second pass labels the rest from their nearest classified neighbours. Character references
    are decoded, whitespace within a block is collapsed, and the retained blocks are joined with newlines, in full
    and in document order.

    A null or empty page, or one with no main text, produces an empty string. Pages are parsed in full, however long
    or malformed. Ties for the longest block go to the first. Duplicate rows are processed independently, and empty
    input produces empty output.
    """

    def extract_batch(html_pages: pa.Array) -> tuple[list[str], list[int]]:
        texts = [extract_page_text(page, rules) for page in html_pages.to_pylist()]
        return texts, [len(text) for text in texts]

    return with_arrow_columns(
        pages, [text_of(html_column)], extract_batch, "text string, n_chars bigint"
    )


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks = extract_blocks(page)
    _unflag_layout_wrappers(blocks, rules)
    blocks, in_content_zone = _select_candidate_blocks(
        _select_headline_blocks(blocks, rules), rules
    )
    labels = [_classify_block(block, rules, in_content_zone) for block in blocks]
    if not any(labels) and None in labels:
        # No block is clearly prose (e.g. the stop words don't cover the language), so use the longest undecided one.
        undecided = (index for index, label in enumerate(labels) if label is None)
        labels[max(undecided, key=lambda index: len(blocks[index].text))] = True
    return "\n".join(
        block.text
        for block, keep in zip(
            blocks, _resolve_undecided_labels(blocks, labels, in_content_zone)
        )
        if keep
    )


def _unflag_layout_wrappers(blocks: list[Block], rules: BlockRules) -> None:
    """Treat an element with a boilerplate name as a layout wrapper if it holds a headline and most of the text."""
    h1_markers = [
        block.box.furniture
        for block in blocks
        if block.box.tag == "h1" and block.is_furniture
    ]
    candidates = [
        marker
        for inner in h1_markers
        for marker in (inner, inner.outer)
        if marker and marker.may_be_layout
    ]
    if not candidates:
        return
    length_by_marker = Counter()
    for block in blocks:
        length_by_marker[
            block.box.furniture if block.is_furniture else None
        ] += _readable_length([block], rules)
    wrapper = max(candidates, key=length_by_marker.__getitem__)
    if length_by_marker[wrapper] > max(length_by_marker[None], rules.long_length):
        mark_content_wrappers(wrapper)


def _select_headline_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the non-boilerplate blocks, limited to the sole headline's section if it holds most of the text."""
    candidates = [block for block in blocks if not block.is_furniture]
    h1_sections = [block.box.section for block in candidates if block.box.tag == "h1"]
    if len(h1_sections) == 1:
        section_blocks = [
            block
            for block in blocks[h1_sections[0].first_block : h1_sections[0].end_block]
            if not block.is_furniture
        ]
        if 2 * _readable_length(section_blocks, rules) > _readable_length(
            candidates, rules
        ):
            return section_blocks
    return candidates


def _readable_length(blocks: Iterable[Block], rules: BlockRules) -> int:
    return sum(
        len(b.text)
        for b in blocks
        if b.link_density <= rules.max_link_density and b.box.tag not in HEADINGS
    )


def _select_candidate_blocks(
    blocks: list[Block], rules: BlockRules
) -> tuple[list[Block], bool]:
    """Return the candidate blocks for the main text, and whether they are inside an article or main element."""
    zone = max(
        (
            block.box.zone
            for block in blocks
            if block.link_density <= rules.max_link_density
        ),
        default=HINTED,
    )
    if zone in (MAIN, ARTICLE):
        return [
            b
            for b in blocks
            if b.box.zone == zone or (b.box.zone == MAIN and b.box.tag == "h1")
        ], True
    # A class name such as "post" is a weak signal, so use it only if it covers over a third of the readable text.
    hinted_blocks = (block for block in blocks if block.box.zone == HINTED)
    if 3 * _readable_length(hinted_blocks, rules) > _readable_length(blocks, rules):
        return [
            block
            for block in blocks
            if block.box.zone == HINTED or block.box.tag == "h1"
        ], False
    return blocks, False


def _classify_block(
    block: Block, rules: BlockRules, in_content_zone: bool
) -> bool | None:
    """Return True for content, False for boilerplate, or None if the block cannot be classified without context."""
    if block.link_density > rules.max_link_density:
        return None if block.box.tag == "h1" and in_content_zone else False
    if len(block.text) < (rules.short_length if in_content_zone else rules.long_length):
        return None
    words = block.text.lower().split()
    is_prose = sum(
        map(rules.stop_words.__contains__, words)
    ) >= rules.min_stop_word_density * len(words)
    return True if is_prose else None


def _resolve_undecided_labels(
    blocks: Sequence[Block], labels: Sequence[bool | None], in_content_zone: bool
) -> list[bool]:
    """Classify the undecided blocks using their neighbours' labels.

    A block between two content blocks is content. Inside an article or main element, one content neighbour is
    enough, and the element's boundaries count as content. Otherwise a block is kept if it is in the same section as
    the nearest content, or is that content's heading. A heading directly above boilerplate is dropped with it.
    """
    nearest_labelled = _find_nearest_indices([label is not None for label in labels])
    nearest_content = _find_nearest_indices([label is True for label in labels])
    keep = [bool(label) for label in labels] + [False]
    for index in reversed(range(len(blocks))):
        block = blocks[index]
        if labels[index] is not None:
            continue
        votes = [
            in_content_zone if neighbour is None else labels[neighbour]
            for neighbour in nearest_labelled[index]
        ]
        if block.box.tag in HEADINGS and keep[index + 1]:
            keep[index] = True
        elif (
            block.box.tag in HEADINGS - {"h1"}
            and nearest_labelled[index][1] == index + 1
        ):
            keep[index] = False
        else:
            content_blocks = (
                blocks[neighbour]
                for neighbour in nearest_content[index]
                if neighbour is not None
            )
            keep[index] = (any if in_content_zone else all)(votes) or any(
                _in_same_section(block, other) for other in content_blocks
            )
    return keep[:-1]


def _find_nearest_indices(mask: Sequence[bool]) -> list[tuple[int | None, int | None]]:
    """For each index, return the nearest preceding and following indices at which ``mask`` is true."""

    def find_previous_matches(indices: range) -> list[int | None]:
        matches, last_match = [], None
        for index in indices:
            matches.append(last_match)
            last_match = index if mask[index] else last_match
        return matches

    indices = range(len(mask))
    return list(
        zip(find_previous_matches(indices), find_previous_matches(indices[::-1])[::-1])
    )


def _in_same_section(block: Block, other: Block) -> bool:
    """Return whether two blocks share a section, or are sibling divs with identical attributes."""
    left, right = block.box, other.box
    are_matching_siblings = (
        left.tag == right.tag == "div"
        and left.parent is right.parent
        and left.attributes == right.attributes
    )
    return left.section is right.section or are_matching_siblings
