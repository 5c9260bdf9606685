"""Detect credentials in text and classify them by owner count. Everything runs in the JVM.

A key that appears under many owners is assumed to be copied from documentation. A key that appears
under a single owner, however often, is probably a real credential.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from coverline.functions.binding import bind_once
from coverline.llm.columns import (
    named,
    null_to_empty,
    make_struct,
    prefix_scan,
    stretches,
    unwrap_rows,
    wrap_rows,
)
from coverline.operators.hot_keys import with_key_summary
from coverline.runtime import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Rule:
    """A detection regex whose group ``value_group`` is a candidate if it matches ``value_pattern``.

    A ``weak`` rule has low confidence, so only its live candidates are reported. ``hint`` is a
    cheaper prefilter pattern that must match every text containing a candidate.
    """

    kind: str
    pattern: str
    value_group: int = 0
    value_pattern: str = ""
    weak: bool = False
    hint: str | None = None


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        value_pattern="^.{12}",
        hint=r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule(
        "opaque",
        r"(?<!\w)\w{32,}",
        value_pattern=r"^(?=.*\d)(?=.*[A-Z]).*[a-z]",
        weak=True,
    ),
)

# Words commonly used in documentation as placeholders for a real key.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx"
)
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class ExampleThresholds:
    """Minimum owner and repository counts, both required to classify a value as an example."""

    owners: int = 5
    repositories: int = 10


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    example_thresholds: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """Scan each full text and add ``secrets``: its findings, sorted by start and then rule order.

    Each rule yields its leftmost non-overlapping matches. A finding contains the match's ``kind``,
    ``start`` and ``end``, the ``value_start`` of the credential that ends the match (0-based code
    points, end exclusive), the value's SHA-256 ``digest``, its corpus-wide ``n_repositories`` and
    ``n_owners``, and a ``verdict``: ``example`` if it meets ``example_thresholds``, else
    ``placeholder`` if it does not look random, else ``live``.

    A null or empty text has no findings. Null counts as one owner, and as one repository per owner.
    Duplicate rows each get their findings but do not inflate the counts. Empty input gives empty
    output. ``docs`` is read twice, so that only matching documents are materialized and shuffled.
    """
    wrapped_df = wrap_rows(
        docs,
        text=null_to_empty(named(text_col)),
        owner=make_struct(name=named(owner_col)),
        repository=make_struct(owner=named(owner_col), name=named(repository_col)),
    )
    prefilter = reduce(
        operator.or_, [col("text").rlike(r.hint or r.pattern) for r in rules]
    )
    candidates = concat(
        *[_candidates(col("text"), rule, i) for i, rule in enumerate(rules)]
    )
    # Materialize the row ids before they are used, so a task retry cannot change them.
    candidates_df = materialize(
        wrapped_df.where(prefilter)
        .select("row", "owner", "repository", candidates.alias("found"))
        .withColumn("row_no", monotonically_increasing_id())
    )
    findings_df = _build_findings(candidates_df, example_thresholds)
    empty_secrets = array().cast(findings_df.schema["secrets"].dataType)
    joined_df = candidates_df.join(findings_df, "row_no", "left")
    return unwrap_rows(joined_df, secrets=coalesce("secrets", empty_secrets)).union(
        unwrap_rows(wrapped_df.where(~prefilter), secrets=empty_secrets)
    )


def redact_secrets(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each live secret with ``marker``, merging overlapping spans. Null stays null."""
    live_secrets = F.filter(secrets, lambda secret: secret["verdict"] == LIVE)
    spans = sort_array(
        transform(
            live_secrets, lambda s: make_struct(start=s["value_start"], end=s["end"])
        )
    )

    def find_gaps(sorted_spans: Column) -> Column:
        starts = array_prepend(prefix_scan(sorted_spans["end"], greatest), 0)
        ends = array_append(sorted_spans["start"], length(text))
        gaps = zip_with(
            starts, ends, lambda start, end: make_struct(start=start, end=end)
        )
        return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    redacted = array_join(stretches(text, bind_once(spans, find_gaps)), marker)
    return when(array_size(live_secrets) > 0, redacted).otherwise(text)


def _candidates(text: Column, rule: Rule, rule_index: int) -> Column:
    """Extract one rule's candidates, deriving offsets from cumulative match and gap lengths."""

    def parse_match(match: Column, end: Column) -> Column:
        def build_candidate(value: Column) -> Column:
            n_distinct = array_size(array_distinct(split(value, "")))
            candidate = make_struct(
                start=end - length(match),
                rule_no=lit(rule_index),
                kind=lit(rule.kind),
                end=end,
                value_start=end - length(value),
                digest=sha2(value, 256),
                looks_random=(n_distinct >= _MIN_DISTINCT_CHARACTERS)
                & ~value.rlike(_PLACEHOLDER_PATTERN),
                weak=lit(rule.weak),
            )
            return when(value.rlike(rule.value_pattern), candidate)

        return bind_once(
            regexp_extract(match, rule.pattern, rule.value_group), build_candidate
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, array_size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        candidates = array_compact(
            zip_with(matches, prefix_scan(lengths, operator.add), parse_match)
        )
        return when(array_size(matches) > 0, candidates).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _build_findings(
    candidates_df: DataFrame, example_thresholds: ExampleThresholds
) -> DataFrame:
    """Return ``(row_no, secrets)``. Counts use a salted join, since an example may be a hot key."""
    counted_df = with_key_summary(
        candidates_df.select("row_no", "owner", "repository", inline("found")),
        ["digest"],
        spread_by="row_no",
        n_repositories=count_distinct("repository"),
        n_owners=count_distinct("owner"),
    )
    is_example = (col("n_owners") >= example_thresholds.owners) & (
        col("n_repositories") >= example_thresholds.repositories
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_random"), LIVE).otherwise(PLACEHOLDER)
    )
    finding = struct(
        "kind",
        "start",
        "end",
        "value_start",
        "digest",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rule_no", finding.alias("finding")))
    )
    return (
        counted_df.withColumn("verdict", verdict)
        .where(~col("weak") | (col("verdict") == LIVE))
        .groupBy("row_no")
        .agg(sorted_findings["finding"].alias("secrets"))
    )
