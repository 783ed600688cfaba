"""Rendering canonical turns as training text with a loss mask, and parsing that text back, in Spark SQL.

Control strings within a turn's text are escaped with a backslash after their first character, and backslashes are
doubled. Text therefore cannot close its own turn or open another, and removing the escapes restores the original.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from barmill.functions.sql import to_aliased_columns
from barmill.llm.rows import let


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit turns.

    Attributes:
        markers: The opening and closing markers for each role.
        other: Fallback markers for any other role: before the role name, between name and text, and after the text.
        trained: The roles whose text is included in the loss mask.
    """

    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openings = [self.other[0], *(opening for opening, _ in self.markers.values())]
        if len(set(openings)) < len(openings) or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "roles need distinct openings, and control strings two characters and no backslash"
            )
        for left in self.controls:
            for right in self.controls:
                if (left != right and left in right) or any(
                    map(left.endswith, _proper_prefixes(right))
                ):
                    raise ValueError(
                        f"{left!r} and {right!r} can overlap, which would make a text ambiguous"
                    )

    @property
    def controls(self) -> list[str]:
        """All distinct control strings, sorted."""
        return sorted(
            {
                *self.other,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``. Reversed by ``unescape``."""
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def surround(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing markers for ``role``."""
        role_prefix, separator, closing = map(lit, self.other)
        opening = concat(role_prefix, self.escape(role), separator)
        for name, (role_opening, role_closing) in self.markers.items():
            opening = when(role == name, role_opening).otherwise(opening)
            closing = when(role == name, role_closing).otherwise(closing)
        return opening, closing


def _proper_prefixes(text: str) -> list[str]:
    return [text[:end] for end in range(1, len(text))]


INSTRUCT_TEMPLATE = ChatTemplate(
    markers={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


def unescape(text: Column) -> Column:
    """Reverse ``ChatTemplate.escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, part_turns: int = 1024
) -> DataFrame:
    """Render conversations as training examples with ``conv_id``, ``part``, ``formatted`` text and a ``loss_mask``.

    The mask lists the text spans of the trained roles, each with ``start`` and ``length`` in characters and
    ``byte_start`` and ``byte_length`` in UTF-8 bytes. Conversations are split into parts by ``turn DIV part_turns``,
    so no task has to collect a very large one. Concatenating the parts in order, nulls last, gives the full text.
    ``is_whole`` is true when all of a conversation's turns are in part 0, which is the usual case.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows produce duplicate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    opening, closing = template.surround(col("role"))
    # Shuffle before escaping to avoid shuffling both the raw and the escaped text.
    df = _partition_turns(turns, part_turns)
    df = df.withColumns(
        {"opening": opening, "body": template.escape(col("text")), "closing": closing}
    )
    rendered = concat("opening", "body", "closing")

    window = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    span_fields = []
    for prefix, size in (("", length), ("byte_", octet_length)):
        end = F.sum(size(rendered)).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        span_fields += [
            (end - size("closing") - size("body")).alias(f"{prefix}start"),
            size("body").alias(f"{prefix}length"),
        ]
    is_trained = col("role").isin(*template.trained).alias("trained")
    segment = struct(
        struct(*span_fields).alias("span"), is_trained, rendered.alias("text")
    )
    segments = df.select("conv_id", "part", "is_whole", segment.alias("piece"))
    grouped = segments.groupBy("conv_id", "part", "is_whole").agg(
        sort_array(collect_list("piece")).alias("pieces")
    )
    return grouped.selectExpr(
        "conv_id",
        "part",
        "array_join(pieces.text, '') AS formatted",
        "filter(pieces, piece -> piece.trained).span AS loss_mask",
        "is_whole",
    )


def _partition_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Partition turns by conversation and ``part``, setting ``is_whole`` if the conversation fits in part 0."""
    turn_struct = struct(
        "turn", *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    df = turns.select(
        "conv_id", expr(f"turn DIV {part_turns} AS home"), turn_struct.alias("said")
    )
    # Turns outside part 0 also emit a text-free marker to part 0. Partial aggregation merges these before the shuffle.
    exploded = df.selectExpr("*", "explode(array_distinct(array(home, 0L))) AS part")
    aggs = to_aliased_columns(
        turns="collect_list(IF(part <=> home, said, NULL))",
        is_whole="every(home <=> 0)",
    )
    return (
        exploded.groupBy("conv_id", "part")
        .agg(*aggs)
        .selectExpr("conv_id", "part", "is_whole", "inline(turns)")
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, using only its control strings."""
    role_prefix, separator, fallback_closing = template.other
    closing_pattern = _regex_alternation(
        {fallback_closing, *(closing for _, closing in template.markers.values())}
    )

    def parse_segment(segment: Column) -> Column:
        known_role_cases = [
            when(
                segment.startswith(opening),
                _turn(lit(role), substr(segment, lit(len(opening) + 1))),
            )
            for role, (opening, _) in template.markers.items()
        ]
        role_and_text = split(
            substr(segment, lit(len(role_prefix) + 1)), re.escape(separator)
        )
        return coalesce(
            *known_role_cases, _turn(unescape(role_and_text[0]), role_and_text[1])
        )

    return transform(array_remove(split(formatted, closing_pattern), ""), parse_segment)


def _turn(role: Column, escaped_text: Column) -> Column:
    return struct(role.alias("role"), unescape(escaped_text).alias("text"))


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in a loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            substring(data, span["byte_start"] + 1, span["byte_length"]).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda data: transform(loss_mask, lambda span: extract_span(data, span)),
    )
