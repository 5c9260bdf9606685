"""Format conversations as training text with round-trip validation. Runs entirely in the JVM.

The text follows this grammar, where a body never contains a control string:

    conversation = begin turn*
    turn         = opening(role) body closing(role)  |  other-opening body "\\n" body other-closing

A character in a body may be escaped as ``&#N;``, where N is its code point.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    forall,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from coverline.functions.binding import bind_once
from coverline.llm.columns import null_to_empty, make_struct, prefix_scan, stretches


@dataclass(frozen=True)
class TurnDelimiters:
    """The control strings that open and close a turn."""

    opening: str
    closing: str


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format. Unlisted roles use ``other`` plus the role name."""

    begin: str = "<s>"
    roles: tuple[tuple[str, TurnDelimiters], ...] = (
        ("system", TurnDelimiters("<<SYS>>", "<</SYS>>")),
        ("user", TurnDelimiters("[INST]", "[/INST]")),
        ("assistant", TurnDelimiters("[ASST]", "</s>")),
    )
    other: TurnDelimiters = TurnDelimiters("[ROLE]", "[/ROLE]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            not control or control[0] in "&#;0123456789\n"
            for control in self._controls()
        ):
            raise ValueError(
                "A control string may not begin with a character that escapes use"
            )
        if self.learned_role not in dict(self.roles):
            raise ValueError(
                f"The learned role {self.learned_role!r} needs marks of its own"
            )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into ``(role, text)`` turns, or null if malformed."""

        def parse_tokens(tokens: Column) -> Column:
            controls = tokens["controls"]
            segments = tokens["between"]

            def parse_turn(_: Column, i: Column) -> Column:
                opening = get(controls, 2 * i + 1)
                closing = get(controls, 2 * i + 2)
                turn = self._read_turn(opening, get(segments, 2 * i + 2), closing)
                return when(get(segments, 2 * i + 3) == "", turn)

            placeholders = array_repeat(lit(0), (array_size(controls) / 2).cast("int"))
            prefix = concat(get(segments, 0), get(controls, 0), get(segments, 1))
            return when(prefix == self.begin, transform(placeholders, parse_turn))

        tokens = make_struct(
            controls=regexp_extract_all(formatted, lit(self._control_pattern()), 0),
            between=split(formatted, self._control_pattern()),
        )
        return bind_once(
            bind_once(tokens, parse_tokens),
            lambda turns: when(forall(turns, isnotnull), turns),
        )

    def render_turn(self, role: Column, text: Column) -> Column:
        """Render a turn with the least escaping needed to round-trip through the parser.

        Tries no escaping first, then escapes only control strings, and finally escapes every
        character that is special in the grammar, which always succeeds.
        """
        expected = array(make_struct(role=role, text=text))

        def check_round_trip(rendered: Column) -> Column:
            return when(
                self.parse(concat(lit(self.begin), rendered)) == expected, rendered
            )

        return coalesce(
            bind_once(self._marked(role, role, text), check_round_trip),
            bind_once(
                self._marked(role, self._defused(role), self._defused(text)),
                check_round_trip,
            ),
            self._marked(
                role, _escape_characters(self._sealed(role), "\n"), self._sealed(text)
            ),
        )

    def unescaped(self, body: Column) -> Column:
        """Unescape a body to recover the original text."""
        for character in (*self._initials(), "\n", "&"):
            body = replace(body, lit(_to_char_reference(character)), lit(character))
        return body

    def _read_turn(self, opening: Column, body: Column, closing: Column) -> Column:
        def matches(delimiters: TurnDelimiters) -> Column:
            return (opening == delimiters.opening) & (closing == delimiters.closing)

        name, text = (self.unescaped(get(split(body, "\n", 2), i)) for i in (0, 1))
        turn = when(
            matches(self.other) & body.contains("\n"), make_struct(role=name, text=text)
        )
        full_text = self.unescaped(body)
        for role, delimiters in self.roles:
            turn = turn.when(
                matches(delimiters), make_struct(role=lit(role), text=full_text)
            )
        return turn

    def _marked(self, role: Column, role_label: Column, body: Column) -> Column:
        def wrap(delimiters: TurnDelimiters, *parts: Column) -> Column:
            return concat(lit(delimiters.opening), *parts, lit(delimiters.closing))

        cases = [
            when(role == name, wrap(delimiters, body))
            for name, delimiters in self.roles
        ]
        return coalesce(*cases, wrap(self.other, role_label, lit("\n"), body))

    def _defused(self, text: Column) -> Column:
        for first_char in self._initials():
            pattern = f"(?={self._control_pattern()}){re.escape(first_char)}"
            text = regexp_replace(text, pattern, _to_char_reference(first_char))
        return text

    def _sealed(self, text: Column) -> Column:
        return _escape_characters(text, "&", *self._initials())

    def _controls(self) -> list[str]:
        pairs = [self.other, *dict(self.roles).values()]
        controls = {
            self.begin,
            *(p.opening for p in pairs),
            *(p.closing for p in pairs),
        }
        return sorted(controls, key=lambda control: (-len(control), control))

    def _control_pattern(self) -> str:
        return "|".join(map(re.escape, self._controls()))

    def _initials(self) -> list[str]:
        return sorted({control[0] for control in self._controls()})


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format ``turns_df(conv_id, turn, role, text)`` as one training text per conversation.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans`` (``start`` and exclusive ``end``,
    in code points, of each body to train on) and ``round_trip``, which is true if parsing the
    formatted text reproduces the source turns.

    Turns are rendered map-side and grouped in a single shuffle. ``turns_per_part`` splits a
    conversation too long for one training text into numbered parts that are aggregated
    independently; without it, ``part`` is 0.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept. Text is never
    truncated. Other columns are ignored, and empty input produces no rows.
    """
    role = null_to_empty(col("role"))
    text = null_to_empty(col("text"))
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("bigint")
    )
    rendered_turn = make_struct(
        unnumbered=col("turn").isNull(),
        turn=col("turn"),
        role=role,
        rendered=template.render_turn(role, text),
        digest=xxhash64(role, text),
    )

    def add_sort_keys(turn: Column) -> Column:
        """Add sort keys, parsing the text from the rendered turn to avoid shuffling it twice."""
        text = template.parse(concat(lit(template.begin), turn["rendered"]))[0]["text"]
        sort_keys = {name: turn[name] for name in ("unnumbered", "turn", "role")}
        return make_struct(**sort_keys, text=text, whole=turn)

    def sort_turns(turns: Column) -> Column:
        has_ties = array_size(array_distinct(turns["turn"])) < array_size(turns)
        sorted_with_tiebreak = sort_array(transform(turns, add_sort_keys))["whole"]
        return when(has_ties, sorted_with_tiebreak).otherwise(sort_array(turns))

    conversations_df = (
        turns_df.select("conv_id", part.alias("part"), rendered_turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(sort_turns(collect_list("turn")).alias("turns"))
        .withColumn("formatted", concat_ws("", lit(template.begin), "turns.rendered"))
    )
    delimiters = dict(template.roles)[template.learned_role]

    def get_loss_span(turn: Column, cumulative_length: Column) -> Column:
        end = len(template.begin) + cumulative_length
        start = end - length(turn["rendered"]) + len(delimiters.opening)
        span = make_struct(start=start, end=end - len(delimiters.closing))
        return when(turn["role"] == template.learned_role, span)

    ends = prefix_scan(
        transform("turns.rendered", lambda turn: length(turn)), operator.add
    )
    parsed_turns = template.parse(col("formatted"))
    digests = transform(parsed_turns, lambda turn: xxhash64(turn["role"], turn["text"]))
    return conversations_df.select(
        "conv_id",
        "part",
        "formatted",
        array_compact(zip_with("turns", ends, get_loss_span)).alias("loss_spans"),
        digests.eqNullSafe(col("turns.digest")).alias("round_trip"),
    )


def audit_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests from the formatted text alone, as a trainer would see it.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for every turn.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped loss span texts, with no separator.
    """
    text = col("formatted")
    loss_texts = transform(stretches(text, col("loss_spans")), template.unescaped)
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    parsed_columns = {
        "turns": template.parse(text),
        "learned": array_join(loss_texts, ""),
    }
    return df.withColumns(parsed_columns).select(
        "conv_id",
        array_size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length(text).cast("bigint").alias("formatted_chars"),
        "part",
        "round_trip",
    )


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _escape_characters(text: Column, *characters: str) -> Column:
    for character in characters:
        text = replace(text, lit(character), lit(_to_char_reference(character)))
    return text
