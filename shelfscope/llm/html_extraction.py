"""Extract the main content of a web page using tag-path ratios (Wu et al., 2013).

Text blocks with the same path from the root share a layout, and content paths have more text and
punctuation per node. The two ratios are combined into one score per path and weighted by markup
hints. Scores of paths near the best path are smoothed towards its score, which preserves headings,
lists and short lines. A threshold then selects the content paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.columns import unnest_columns, nest_columns
from shelfscope.llm.html_blocks import Block, Element, parse_blocks

_PUNCTUATION = ".,;:!?。，、；：！？،؟।"
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ROOT_TAGS = {"", "html", "body"}
# Tags and class, id or role tokens that usually indicate boilerplate or article content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads adsense adv advert advertisement adverts alert aside banner breadcrumb breadcrumbs "
    "byline comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright disqus foot footer login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share side sidebar "
    "signup social sponsor sponsored subscribe tags topbar trending".split()
)
_HEADER_WORDS = {"head", "header"}
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Extract the main content of each full ``html`` page into ``text``, without a shuffle.

    Pages are processed independently. A path counts as content if its smoothed score exceeds
    ``threshold`` times the best score. Character references are decoded, whitespace is collapsed,
    and blocks are joined with a space in document order.

    Null, empty and boilerplate-only pages produce an empty string. Malformed, truncated or deeply
    nested markup is parsed on a best-effort basis in linear time. IDs may be null or duplicated,
    empty input produces an empty result, and an existing ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py() or "", threshold) for page in html_batch),
            pa.string(),
        )

    return unnest_columns(
        nest_columns(pages), text=extract(F.col("row.html").cast("string"))
    )


def extract_page_text(html: str, threshold: float = 0.4) -> str:
    """Return the joined text of the blocks whose tag paths pass the threshold."""
    elements, blocks = parse_blocks(html)
    weights = _compute_markup_weights(elements, blocks)
    paths = _paths(elements, blocks)
    blocks = [block for block in blocks if weights[block.element]]
    if not blocks:
        return ""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[paths[block]].append(block)
    scores = {
        path: weights[group[0].element] * _score_tag_path(group)
        for path, group in blocks_by_path.items()
    }
    best_path = max(scores, key=scores.get)
    nearby_blocks = _find_nearby_blocks(blocks_by_path[best_path], blocks)
    content_paths = {
        path
        for path, group in blocks_by_path.items()
        if (scores[path] + _smoothing_weight(group, nearby_blocks) * scores[best_path])
        / 2
        > threshold * scores[best_path]
    }
    return " ".join(block.text for block in blocks if paths[block] in content_paths)


def _paths(
    elements: list[Element], blocks: list[Block]
) -> dict[Block, tuple[int, bool]]:
    """Map each block to an ID for its ancestor tags and classes, and a flag for link blocks.

    Table cells and multi-block ``div`` elements are distinguished by position if they have no class.
    """
    block_counts = Counter(block.element for block in blocks)
    path_ids = {}
    element_paths = {}
    for element in reversed(elements):
        block_counts[element.parent] += block_counts[element]
    for element in elements:
        use_position = element.tag == "td" or (
            element.tag == "div" and block_counts[element] > 1
        )
        qualifier = element.attributes.get("class") or (use_position and element.number)
        path_key = (element_paths.get(element.parent), element.tag, qualifier)
        element_paths[element] = path_ids.setdefault(path_key, len(path_ids))
    return {
        block: (element_paths[block.element], _is_link_block(block)) for block in blocks
    }


def _score_tag_path(blocks: list[Block]) -> float:
    """Score a path as the geometric mean of its text and punctuation ratios, discounting links.

    Sibling paragraphs accumulate score, unlike teasers and comments that each have their own parent.
    """
    normalizer = math.sqrt(
        len(blocks) * len({block.element.parent for block in blocks})
    )
    text = "".join(block.text for block in blocks)
    punctuation_count = 1 + sum(map(text.count, _PUNCTUATION))
    return math.sqrt(
        len(text) / normalizer * punctuation_count / normalizer
    ) * _non_link_ratio(blocks)


def _non_link_ratio(blocks: list[Block]) -> float:
    link_chars = sum(block.link_chars for block in blocks if block.element.tag != "h1")
    return max(0.0, 1 - link_chars / sum(len(block.text) for block in blocks))


def _is_link_block(block: Block) -> bool:
    return _non_link_ratio([block]) < 0.2


def _smoothing_weight(blocks: list[Block], nearby_blocks: set[Block]) -> float:
    """Return the fraction of the best score a path receives: 1 if nearby, less for link lists."""
    prose_weight = (
        1.0 if blocks[0].element.tag == "p" else min(1.0, 2.5 * _non_link_ratio(blocks))
    )
    return prose_weight * sum(block in nearby_blocks for block in blocks) / len(blocks)


def _find_nearby_blocks(best_blocks: list[Block], blocks: list[Block]) -> set[Block]:
    """Find the blocks that are close to the best path in the DOM tree.

    These are the blocks in its enclosing article (or else its container), excluding deeply nested
    trailing blocks such as a comment thread; a title just above it; and similar sibling sections
    under the same title.
    """
    containers = [
        c
        for c in _iter_containers(best_blocks[0])
        if c.last >= best_blocks[-1].element.number
    ]
    scope = next(
        (element for element in containers if element.tag == "article"), containers[0]
    )
    in_scope = [
        block for block in blocks if scope.number <= block.element.number <= scope.last
    ]
    while in_scope[-1].element.divisions > best_blocks[0].element.divisions + 1:
        in_scope.pop()
    if any(block.element.tag == "h1" for block in in_scope):
        return set(in_scope)

    preceding = blocks[: blocks.index(in_scope[0])]
    nearby = {
        *in_scope,
        *(block for block in preceding[-3:] if block.element.tag == "h1"),
    }
    nearby.update(
        block for block in preceding[-1:] if block.element.tag in _HEADING_TAGS
    )
    siblings = [block for block in blocks if block.element.parent is scope.parent]
    if (
        any(block.element.tag == "h1" for block in siblings)
        and scope.parent.tag not in _ROOT_TAGS
    ):
        nearby.update(
            block for block in siblings if block.element.tag in {"p", *_HEADING_TAGS}
        )
        if not _extract_name_tokens(scope) & _ARTICLE_WORDS:
            link_containers = {b.element.container for b in blocks if _is_link_block(b)}
            sections = {
                b.element.parent
                for b in blocks
                if b.element.tag == best_blocks[0].element.tag
            }
            sections = {
                s for s in sections - link_containers if s and s.parent is scope.parent
            }
            nearby.update(block for block in blocks if block.element.parent in sections)
    return nearby


def _iter_containers(block: Block) -> Iterator[Element]:
    """Yield the containers enclosing a block, innermost first."""
    element = block.element.container
    while element:
        yield element
        element = element.parent and element.parent.container


def _compute_markup_weights(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Weight elements: 0 in boilerplate, above 1 in article markup or the title's container.

    A form or an element with a boilerplate name is treated as a layout wrapper instead if it
    contains the main content, or the title and much of the text. In a header within the article,
    only the headings are kept.
    """
    char_counts = Counter()
    title_ancestors = set()
    main_wrappers = set()
    for block in blocks:
        char_counts[block.element] += len(block.text) * (block.element.tag != "h1")
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        if element.tag == "h1" or element in title_ancestors:
            title_ancestors.add(element.parent)
        is_main = (
            element.tag in ("main", "body") or element.attributes.get("role") == "main"
        )
        if (
            is_main
            or element in main_wrappers
            or (element.tag == "article" and element in title_ancestors)
        ):
            main_wrappers.update((element, element.parent))

    title_parents = {element.parent for element in elements if element.tag == "h1"}
    weights, header_elements = {None: 1.0}, set()
    for element in elements:
        tokens = _extract_name_tokens(element)
        weight = weights[element.parent]
        is_wrapper = element in main_wrappers or (
            element in title_ancestors and 3 * char_counts[element] > char_counts[None]
        )
        is_boilerplate = not is_wrapper and (
            element.tag == "form" or tokens & _BOILERPLATE_WORDS
        )
        is_header = not is_wrapper and (
            element.tag == "header" or tokens & _HEADER_WORDS
        )
        if is_header or element.parent in header_elements:
            header_elements.add(element)
        if is_boilerplate or (is_header and weight <= 1):
            weight = 0.0
        elif element.tag in _BOILERPLATE_TAGS and element not in main_wrappers:
            weight = 0.0
        elif element.tag in ("article", "main"):
            weight *= 8
        elif element.tag not in _ROOT_TAGS:
            weight *= (2 if tokens & _ARTICLE_WORDS else 1) * (
                4 if element in title_parents else 1
            )
        # Content two divs below the title's parent is as likely to be comments as the article.
        if (
            element.tag == "div" == element.parent.tag
            and element.parent.parent in title_parents
        ):
            weight /= 2
        weights[element] = min(weight, 1024.0)
    return weights | {
        element: 0.0 for element in header_elements if element.tag not in _HEADING_TAGS
    }


def _extract_name_tokens(element: Element) -> frozenset[str]:
    """Tokenize an element's class, id and role attributes.

    Headings are skipped because their attributes tend to repeat the heading text.
    """
    if not element.attributes or element.tag in _HEADING_TAGS:
        return frozenset()
    names = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    )
    return frozenset(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", names)))
