"""Markup-based prior weights that penalize lines likely to be boilerplate.

A line's text-to-tag ratio is multiplied by its weight. Only content explicitly marked as a menu,
footer, sidebar or form by its tag or role gets zero weight. Class names and repeated structures are
heuristics: they lower the weight, but a high enough ratio can override them.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from rollbook.llm.arrays import range_coverage_mask
from rollbook.llm.html_lines import HEADING_TAGS, Block, Line

DECLARED = 0.0
UNLIKELY = 0.1
OUTSIDE = 0.3
DOUBTFUL = 0.5

# Tags and ARIA roles that explicitly mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)

# Words in class names and ids that almost always indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo replies sidebar signup sponsor sponsored subscribe toolbar
    topbar""".split()
)

# Words that often indicate boilerplate but can also be the topic of a section.
_AMBIGUOUS_WORDS = frozenset(
    "advertising aside foot header related reply share side social".split()
)

# Class names that mark the article itself.
_ARTICLE_NAMES = frozenset("article entry hentry post story".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_NAME = re.compile(
    r"(has|with|no|tag|category)[-_].*|.*[-_](open|closed|enabled|free)"
)

_MAX_MENU_ENTRY_CHARS = 30
_MAX_BYLINE_CHARS = 60


def compute_line_weights(
    lines: Sequence[Line], blocks: Sequence[Block], lengths: np.ndarray
) -> np.ndarray:
    """Return a weight from 0 to 1 per line. ``lengths`` counts each line's non-link characters."""
    cum_chars, cum_titles = (
        np.cumsum([0, *values])
        for values in (lengths, [line.block.tag == "h1" for line in lines])
    )

    def has_title(block: Block) -> bool:
        return cum_titles[block.end] > cum_titles[block.first]

    def has_most_text(block: Block) -> bool:
        return 2 * (cum_chars[block.end] - cum_chars[block.first]) > cum_chars[-1]

    blocks_by_weight = defaultdict(
        list, {UNLIKELY: _find_comment_blocks(lines, blocks)}
    )
    for block in blocks:
        if (weight := _block_weight(block, lines)) < 1:
            # Some sites wrap the whole page in a form, or in a layout named after its sidebar.
            may_wrap_page = block.tag == "form" or weight > DECLARED
            if not (may_wrap_page and has_title(block) and has_most_text(block)):
                blocks_by_weight[weight].append(block)
    weights = np.where(_menu_entry_mask(lines), UNLIKELY, 1.0)
    for weight, group in blocks_by_weight.items():
        if group:
            weights[_block_line_mask(group, lines)] *= weight
    if articles := [
        b for b in blocks if b.tag == "article" and has_title(b) and has_most_text(b)
    ]:
        weights[~_block_line_mask(articles, lines)] *= OUTSIDE
    return weights


def _block_weight(block: Block, lines: Sequence[Line]) -> float:
    # A header inside an article contains its title, so it is not boilerplate.
    exempt = {"header"} if block.in_article else set()
    if block.tag in _BOILERPLATE_TAGS - exempt or block.role in _BOILERPLATE_ROLES:
        return DECLARED
    classes = block.classes.split()
    if block.tag in {
        "html",
        "body",
        "main",
        *HEADING_TAGS,
    } or _ARTICLE_NAMES.intersection(classes):
        return 1.0
    words = _words(classes)
    first_line = lines[block.first]
    # An id that repeats a multi-word heading is a section anchor, not a hint about its purpose.
    id_words = _words([block.id])
    if not (
        first_line.block.tag in HEADING_TAGS
        and _is_heading_anchor(id_words, first_line.text)
    ):
        words |= id_words
    if words & _BOILERPLATE_WORDS:
        return UNLIKELY
    return DOUBTFUL if words & _AMBIGUOUS_WORDS - exempt else 1.0


def _is_heading_anchor(id_words: set[str], heading: str) -> bool:
    return id_words <= _words(heading.split()) and not id_words <= _BOILERPLATE_WORDS


def _words(names: Iterable[str]) -> set[str]:
    semantic_names = (
        name for name in names if name and not _STATE_NAME.fullmatch(name)
    )
    return {
        word.lower() for name in semantic_names for word in _NAME_WORD.findall(name)
    }


def _menu_entry_mask(lines: Sequence[Line]) -> np.ndarray:
    """Flag lines of mostly short links that have several links or are next to another such line."""
    lengths, link_chars, num_links = np.array(
        [(len(line.text), line.linked, line.links) for line in lines]
    ).T
    is_entry = (2 * link_chars > lengths) & (
        link_chars <= _MAX_MENU_ENTRY_CHARS * num_links
    )
    is_entry &= [line.block.tag not in HEADING_TAGS for line in lines]
    padded = np.concatenate([[False], is_entry, [False]])
    return is_entry & ((num_links > 1) | padded[:-2] | padded[2:])


def _find_comment_blocks(lines: Sequence[Line], blocks: Sequence[Block]) -> list[Block]:
    """Find unmarked user comments: similar sibling blocks that each start with a byline."""
    siblings = defaultdict(list)
    for block in blocks:
        if block.tag in ("article", "div", "li") and block.end - block.first > 1:
            siblings[block.parent, block.tag, block.classes].append(block)

    def has_byline(block: Block) -> bool:
        byline = lines[block.first]
        is_label = (
            byline.block.tag in ("div", "footer", "header")
            and byline.block is not block
        )
        return is_label and len(byline.text) <= _MAX_BYLINE_CHARS

    groups = (
        group
        for group in siblings.values()
        if len(group) > 1 and all(map(has_byline, group))
    )
    return [block for group in groups for block in group]


def _block_line_mask(blocks: Sequence[Block], lines: Sequence[Line]) -> np.ndarray:
    return range_coverage_mask(
        *np.array([(block.first, block.end) for block in blocks]).T, len(lines)
    )
