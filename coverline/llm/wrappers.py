"""Extract the main text of web pages using per-host wrapper induction (Crescenzi et al., 2001).

1. Reduce each page to its DOM tree shape and a digest of each text block.
2. Use the host's most common shape as its pivot. Simple tree matching aligns each of the host's
   pages with the pivot, assigning every block a slot that is consistent across pages.
3. Count texts per slot across all pages. Texts that are constant in their slot form the template.
4. Treat variable text as content. Menus, ads and comments also vary, so each page votes for the
   slots its markup suggests are the article, and the majority applies to the whole host.
5. Extract a page by aligning it with the pivot and selecting the text in the content slots. Fall
   back to markup heuristics only where the wrapper has no rule, such as a rare element or layout.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, dropwhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from coverline.llm import dom
from coverline.llm.batches import map_records
from coverline.llm.columns import (
    named,
    null_to_empty,
    make_struct,
    unwrap_rows,
    wrap_rows,
)
from coverline.llm.dom import Block, Element
from coverline.operators.hot_keys import splittable_join
from coverline.runtime import materialize

_HOST_PATTERN = (
    r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PAGE_SUMMARY_SCHEMA = """shape string,
    sightings array<struct<place string, digest bigint, chosen bigint, passed_over boolean>>"""


@dataclass(frozen=True)
class InductionConfig:
    """Thresholds for wrapper induction.

    A text is constant if it appears in its slot on at least ``slot_share`` of the pages that fill
    that slot, on at least two distinct pages, and on ``host_share`` of the host's pages. This caps
    a template at 1 / ``host_share`` times the average page's block count, regardless of host size.
    Inside the article, where a few pages may quote the same passage, ``sure_pages`` are required.

    The same ratios determine whether a slot is content, once ``sure_pages`` pages fill it.
    """

    slot_share: float = 0.8
    host_share: float = 0.1
    sure_pages: int = 5


def induce_wrappers(
    pages: DataFrame,
    config: InductionConfig = InductionConfig(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return one materialized row per ``host``, with its ``pivot`` and the rules for its slots.

    ``template`` lists constant texts as ``(slot, digest, sure)``, and ``fields`` lists slots with
    a consensus as ``(slot, content)``. Pages vote before the template is known, so a host gets no
    fields if much of the text selected as article content turns out to be constant.

    All pages are used, deduplicated by their blocks within each host. Ties for the pivot go to the
    larger shape. Pages whose URL is null or has no host are ignored. Only shapes and digests are
    shuffled, and a host's pages never need to be collected in a single task.
    """
    summary = map_records(
        make_struct(html=null_to_empty(named(html))),
        _summarize_page,
        _PAGE_SUMMARY_SCHEMA,
    )
    summaries_df = materialize(
        pages.select(_extract_host(named(url)).alias("host"), summary.alias("outline"))
        .where("host != ''")
        .select("host", "outline.*")
        .distinct()
    )
    pivot_sort_key = struct("count", length("shape"), "shape")
    hosts_df = materialize(
        summaries_df.groupBy("host", "shape")
        .count()
        .groupBy("host")
        .agg(
            F.max(pivot_sort_key)["shape"].alias("pivot"),
            F.sum("count").alias("host_pages"),
        )
    )
    frequent_df = _find_frequent_occurrences(
        splittable_join(summaries_df, hosts_df, ["host"]), config
    )
    return materialize(
        hosts_df.drop("host_pages").join(
            _build_templates(frequent_df, config), "host", "left"
        )
    )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add ``text``: each page's article blocks in document order, joined by two newlines.

    Character references are decoded and whitespace within a block is collapsed. ``wrappers`` may
    come from an earlier crawl; if omitted, they are induced from ``pages``, which is read twice.

    Null or empty pages and pages without an article yield empty text. Pages without a wrapper, such
    as those with a null URL, use markup heuristics only. Duplicate rows get identical text, and
    pages are never truncated, regardless of length or nesting. Empty input yields empty output.
    """
    if wrappers is None:
        wrappers = induce_wrappers(pages, url=url, html=html)
    keyed_df = wrap_rows(pages, host=_extract_host(named(url)))
    joined_df = splittable_join(
        keyed_df, wrappers.where("template IS NOT NULL"), ["host"], "left"
    )
    page = struct(
        null_to_empty(col("row")[html]).alias("html"), "pivot", "template", "fields"
    )
    return unwrap_rows(joined_df, text=map_records(page, _extract_page_text, "string"))


def _extract_host(url: Column) -> Column:
    return lower(regexp_extract(url, _HOST_PATTERN, 1))


def _summarize_page(html: str) -> tuple[str, list[tuple]]:
    """Return a page's shape and an occurrence record for each text and each filled DOM position.

    Position records have a null digest. ``chosen`` counts the characters selected for the article,
    and ``passed_over`` flags whether any block at that position was excluded.
    """
    shape, blocks = dom.parse_page(html)
    candidates = _remove_boilerplate(blocks)
    article_blocks = set(_find_article_blocks(candidates))
    article_chars = Counter({(block.element.place, None): 0 for block in blocks})
    for block in candidates:
        for digest in (None, _hash_block(block)):
            article_chars[block.element.place, digest] += len(block.text) * (
                block in article_blocks
            )
    excluded_positions = {
        block.element.place for block in blocks if block not in article_blocks
    }
    return json.dumps(shape), [
        (*key, n, key[0] in excluded_positions) for key, n in article_chars.items()
    ]


def _find_frequent_occurrences(
    summaries_df: DataFrame, config: InductionConfig
) -> DataFrame:
    """Count pages and votes per slot and text, keeping those above the host's minimum support."""

    def align_to_pivot(shape: str, pivot: str) -> dict[str, str]:
        return dom.slots(json.loads(shape), json.loads(pivot))

    slots = map_records(
        struct("shape", "pivot"), align_to_pivot, "map<string, string>", remember=True
    )
    occurrences = transform(
        "sightings", lambda s: s.withField("slot", col("slots")[s["place"]])
    )
    return materialize(
        summaries_df.withColumn("slots", slots)
        .select("host", "host_pages", inline(occurrences))
        .groupBy("host", "host_pages", "slot", "digest")
        .agg(
            count("*").alias("pages"),
            F.sum("chosen").alias("chosen_chars"),
            count_if(~col("passed_over")).alias("ayes"),
            count_if(col("chosen") == 0).alias("noes"),
        )
        .where(col("pages") >= greatest(lit(2), col("host_pages") * config.host_share))
    )


def _build_templates(frequent_df: DataFrame, config: InductionConfig) -> DataFrame:
    """Aggregate frequent occurrences into one ``(host, template, fields)`` row per host."""

    def collect_slots(condition: Column, **columns: Column) -> Column:
        return sort_array(
            collect_list(when(condition, make_struct(slot=col("slot"), **columns)))
        )

    def sum_article_chars(condition: Column) -> Column:
        return F.sum(when(condition, col("chosen_chars")).otherwise(0))

    is_slot = col("digest").isNull()
    is_confident = col("pages") >= config.sure_pages
    majority_threshold = col("filled") * config.slot_share
    is_constant = ~is_slot & (col("pages") >= majority_threshold)
    has_consensus = (
        is_slot & is_confident & (greatest("ayes", "noes") >= majority_threshold)
    )
    fields = collect_slots(has_consensus, content=col("ayes") > col("noes"))
    is_unreliable = sum_article_chars(is_constant) > sum_article_chars(is_slot) * (
        1 - config.slot_share
    )
    slot_counts_df = frequent_df.where(is_slot).select(
        "host", "slot", col("pages").alias("filled")
    )
    return (
        frequent_df.join(slot_counts_df, ["host", "slot"])
        .groupBy("host")
        .agg(
            collect_slots(is_constant, digest=col("digest"), sure=is_confident).alias(
                "template"
            ),
            when(is_unreliable, array()).otherwise(fields).alias("fields"),
        )
    )


def _extract_page_text(
    html: str,
    pivot: str | None,
    template: Sequence[dict] | None,
    fields: Sequence[dict] | None,
) -> str:
    shape, blocks = dom.parse_page(html)
    if pivot is None:
        content = _find_article_blocks(_remove_boilerplate(blocks))
    else:
        content = _select_content_blocks(
            blocks, dom.slots(shape, json.loads(pivot)), template, fields
        )
    return "\n\n".join(block.text for block in content)


def _select_content_blocks(
    blocks: Sequence[Block],
    slots: dict[str, str],
    template: Sequence[dict],
    fields: Sequence[dict],
) -> list[Block]:
    """Return the non-template blocks in the content slots.

    Markup heuristics handle slots missing from ``fields``, and links, which may be a menu in any
    slot. They also handle the whole page if it fills no content slot, since its layout differs.
    """
    is_content = {field["slot"]: field["content"] for field in fields}

    def classify_block(block: Block) -> bool | None:
        label = is_content.get(slots[block.element.place])
        return None if label and block.linked else label

    variable_blocks = _remove_template_blocks(blocks, slots, template)
    labels = [classify_block(block) for block in variable_blocks]
    if any(labels) and None not in labels:
        return list(compress(variable_blocks, labels))
    candidates = _remove_template_blocks(_remove_boilerplate(blocks), slots, template)
    if not any(labels):
        return _find_article_blocks(candidates)
    fallback_blocks = set(
        _find_article_blocks(
            [block for block in candidates if classify_block(block) is not False]
        )
    )
    return [
        block
        for block, label in zip(variable_blocks, labels)
        if label or block in fallback_blocks
    ]


def _remove_boilerplate(blocks: Sequence[Block]) -> list[Block]:
    """Remove link menus and blocks marked as boilerplate by tag, class, id or role.

    An article's headings are kept even when they are inside its header.
    """
    headlines = (block for block in blocks if block.element.tag == "h1")
    headline = next(
        (b for b in headlines if _is_within_tags(b.element, "article", "main")), None
    )
    containers = _find_article_containers(blocks)
    # A list or table row is a menu only if all its items are links.
    non_menu_parents = {block.element.parent for block in blocks if not block.linked}

    def is_menu(element: Element) -> bool:
        is_item = element.tag in ("li", "td", "th", "dd", "dt")
        return element.tag not in dom.PROSE and not (
            is_item and element.parent in non_menu_parents
        )

    def excludes_block(element: Element, block: Block) -> bool:
        if not (
            element.is_furniture
            or (element.named_furniture and element not in containers)
        ):
            return False
        is_heading = (
            block.element.tag in dom.HEADINGS
            if element.tag == "header"
            else block is headline
        )
        return not (is_heading and _is_within_tags(element, "article", "main"))

    return [
        block
        for block in blocks
        if not (block.linked and is_menu(block.element))
        and not any(
            excludes_block(element, block) for element in block.element.lineage()
        )
    ]


def _find_article_containers(blocks: Sequence[Block]) -> set[Element]:
    """Return the elements that contain the article, even if they are named like boilerplate.

    A container encloses the ``main`` element, encloses an ``article`` with the headline, or
    contains the headline and most of the page's text.
    """
    containers, headline_ancestors = set(), set()
    for element in {block.element for block in blocks}:
        content_tags = ("main", "article") if element.tag == "h1" else ("main",)
        containers.update(
            dropwhile(
                lambda ancestor: ancestor.tag not in content_tags, element.lineage()
            )
        )
        if element.tag == "h1":
            headline_ancestors.update(
                ancestor for ancestor in element.lineage() if ancestor.named_furniture
            )
    text_lengths = Counter()
    half_length = _total_text_length(blocks) / 2
    for block in blocks if headline_ancestors else ():
        text_lengths.update(dict.fromkeys(block.element.lineage(), len(block.text)))
    return containers | {
        element for element in headline_ancestors if text_lengths[element] > half_length
    }


def _remove_template_blocks(
    blocks: Sequence[Block], slots: dict[str, str], template: Sequence[dict]
) -> list[Block]:
    """Remove template blocks, keeping low-confidence constants that appear within the content."""
    if not template:
        return list(blocks)
    is_confident = {
        (entry["slot"], entry["digest"]): entry["sure"] for entry in template
    }
    keys = [(slots[block.element.place], _hash_block(block)) for block in blocks]
    variable_slots = {
        slot for slot, digest in keys if (slot, digest) not in is_confident
    }
    return [
        block
        for block, key in zip(blocks, keys)
        if not is_confident.get(key)
        and (key[0] in variable_slots or _is_within_tags(block.element, "article"))
    ]


def _find_article_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the blocks of the subtree containing the article, searching down from the root.

    The search prefers an ``article`` or ``main`` element, then a headline with text under it, then
    the branch with the most text; ties go to the first. It stops at an article, at an element that
    directly contains prose, or where the text is spread over similar or uniformly small children.
    """
    for tag in ("main", "article"):
        blocks = [
            block for block in blocks if _is_within_tags(block.element, tag)
        ] or blocks
    paths = {block.element: list(block.element.lineage())[::-1] for block in blocks}
    headline = next((block for block in blocks if block.element.tag == "h1"), None)
    region = blocks
    for depth in range(1, dom.MAX_DEPTH):
        if not region or any(len(paths[block.element]) == depth for block in region):
            break
        branches: dict[Element, list[Block]] = defaultdict(list)
        for block in region:
            branches[paths[block.element][depth]].append(block)
        headline_branches = [
            child
            for child, subtree in branches.items()
            if headline in subtree and len(subtree) > 2
        ]
        best = max(
            headline_branches or branches,
            key=lambda child: _total_text_length(branches[child]),
        )
        is_layout = best.label == "div" or (
            headline_branches and best.tag in ("article", "tr", "td")
        )
        is_section = (
            not is_layout and sum(child.label == best.label for child in branches) > 1
        )
        if best.parent.tag == "article" or any(
            child.tag in dom.PROSE for child in branches
        ):
            break
        if is_section or not (
            headline_branches
            or 2 * _total_text_length(branches[best]) > _total_text_length(region)
        ):
            break
        region = branches[best]
    region_elements = {block.element for block in region}
    return [
        block
        for block in blocks
        if block.element in region_elements or block is headline
    ]


def _is_within_tags(element: Element, *tags: str) -> bool:
    return any(ancestor.tag in tags for ancestor in element.lineage())


def _total_text_length(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _hash_block(block: Block) -> int:
    return int.from_bytes(hashlib.sha256(block.text.encode()).digest()[:8], signed=True)
