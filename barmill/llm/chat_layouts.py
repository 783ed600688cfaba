"""Normalization of prompt, instruction and message records from many layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths, such as ``$.messages[].role``. It selects the layout
whose mapping is used to extract the turns. Everything runs in Spark SQL on the variant type, with no per-row Python.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    flatten,
    inline,
    lit,
    map_entries,
    nullif,
    sha2,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from barmill.functions.sql import quote
from barmill.llm.rows import let


@dataclass(frozen=True)
class TurnMapping:
    """A mapping from source fields to turns. Fields are dotted paths, relative to each element if ``each`` is set.

    Attributes:
        text: The field containing the text.
        role: A constant role for these turns.
        role_field: The field containing the role, if it is not constant.
        each: An array field with one turn per element. If unset, the mapping produces a single turn.
        appended: An optional field whose text, if non-empty, is appended after a blank line.
        optional: Whether the fields may be missing. If so, the turn is dropped when its text is null or empty.
    """

    text: str
    role: str | None = None
    role_field: str | None = None
    each: str | None = None
    appended: str | None = None
    optional: bool = False

    def paths(self, *fields: str | None) -> set[str]:
        """Return the fully qualified paths of the given fields, skipping unset ones."""
        return {
            f"$.{self.each}[].{name}" if self.each else f"$.{name}"
            for name in fields
            if name
        }


@dataclass(frozen=True)
class Layout:
    """A mapping from one record schema to canonical turns.

    Attributes:
        name: The layout name used in reports.
        parts: The turn mappings, in output order.
        number_field: The field containing the turn number, for layouts that store one record per turn.
        roles: A mapping from source roles to canonical roles. Unmapped roles pass through unchanged.
    """

    name: str
    parts: tuple[TurnMapping, ...]
    number_field: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> set[str]:
        """The field paths that every record of this layout must have."""
        paths = (
            mapping.paths(mapping.text, mapping.role_field)
            for mapping in self.parts
            if not mapping.optional
        )
        return set().union(
            *paths, [f"$.{self.number_field}"] if self.number_field else []
        )

    @property
    def optional(self) -> set[str]:
        """The field paths that are mapped but not required."""
        paths = (
            mapping.paths(mapping.text, mapping.role_field, mapping.appended)
            for mapping in self.parts
        )
        return set().union(*paths) - self.required


def _build_qa_mappings(
    question: str, answer: str, appended: str | None = None, system: str = "system"
) -> tuple[TurnMapping, ...]:
    user_turn = TurnMapping(question, "user", appended=appended)
    return (
        TurnMapping(system, "system", optional=True),
        user_turn,
        TurnMapping(answer, "assistant"),
    )


_SYSTEM_TURN = TurnMapping("system", "system", optional=True)
# Aliases that public chat datasets use for the user and assistant roles.
_ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    Layout("turn_rows", (TurnMapping("text", role_field="role"),), number_field="turn"),
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnMapping("content", role_field="role", each="messages")),
        roles=_ROLE_ALIASES,
    ),
    Layout(
        "authored_messages",
        (TurnMapping("content.text", role_field="author.role", each="messages"),),
        roles=_ROLE_ALIASES,
    ),
    Layout(
        "speaker_list",
        (_SYSTEM_TURN, TurnMapping("value", role_field="from", each="conversations")),
        roles=_ROLE_ALIASES,
    ),
    Layout(
        "dialog",
        (TurnMapping("text", role_field="speaker", each="dialog.turns"),),
        roles=_ROLE_ALIASES,
    ),
    Layout(
        "instruction_output",
        _build_qa_mappings("instruction", "output", appended="input"),
    ),
    Layout(
        "instruction_response",
        _build_qa_mappings("instruction", "response", appended="context"),
    ),
    Layout("prompt_completion", _build_qa_mappings("prompt", "completion")),
    Layout("prompt_response", _build_qa_mappings("prompt", "response")),
    Layout(
        "question_answer", _build_qa_mappings("question", "answer", appended="context")
    ),
    Layout(
        "question_response",
        _build_qa_mappings("question", "response", system="system_prompt"),
    ),
)


def records_from_table(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Convert a typed table to ``conv_id`` and a variant ``record``. Columns that no layout references are pruned."""
    mapped_columns = {
        path.replace("[]", "").split(".")[1] for path in _known_paths(layouts)
    }
    columns = [quote(name) for name in df.columns if name in mapped_columns]
    return df.select("conv_id", to_variant_object(struct(*columns)).alias("record"))


def records_from_json(df: DataFrame, column: str = "json") -> DataFrame:
    """Parse a JSON column and return ``conv_id`` and ``record``. Malformed JSON gives a null record with no layout."""
    return df.select("conv_id", try_parse_json(column).alias("record"))


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each record's field ``paths``, the ``fingerprint`` of those that layouts reference, and its ``layout``.

    A field counts as present even if its value is null. A record with fields from several layouts matches the first
    whose required fields are all present. If none matches, the layout is null.
    """
    known_paths = _known_paths(layouts)
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths)
    layout_by_fingerprint = {
        _fingerprint_paths(layout.required | set(optional_paths)): layout.name
        for layout in reversed(layouts)
        for size in range(len(layout.optional) + 1)
        for optional_paths in combinations(layout.optional, size)
    }
    fallback_matches = (
        when(
            _fingerprint_column(layout.required) == _fingerprint_paths(layout.required),
            layout.name,
        )
        for layout in layouts
    )
    return (
        records.select(
            "conv_id", "record", _field_paths(col("record"), max_depth).alias("paths")
        )
        .withColumn("fingerprint", _fingerprint_column(known_paths))
        .withColumn(
            "layout",
            coalesce(
                _look_up(layout_by_fingerprint, col("fingerprint")), *fallback_matches
            ),
        )
    )


def count_records_by_layout(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` per fingerprint and layout, with sample ``paths`` to help identify unmapped schemas."""
    grouped = detect_layouts(records, layouts).groupBy("fingerprint", "layout")
    return grouped.agg(count("*").alias("records"), F.max("paths").alias("paths"))


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``.

    A null role or text becomes empty, and text is never truncated. Null ids and turn numbers stay null, and duplicate
    records produce duplicate turns. Records without a layout are dropped; ``count_records_by_layout`` reports them.
    """
    turns = coalesce(
        *(
            when(col("layout") == layout.name, _read(col("record"), layout))
            for layout in layouts
        )
    )
    return detect_layouts(records, layouts).select("conv_id", inline(turns))


def _known_paths(layouts: Sequence[Layout]) -> set[str]:
    return set().union(*(layout.required | layout.optional for layout in layouts))


def _fingerprint_paths(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _fingerprint_column(candidate_paths: Iterable[str]) -> Column:
    present_paths = F.filter(
        lit(sorted(candidate_paths)), lambda path: array_contains("paths", path)
    )
    return sha2(array_join(present_paths, "\n"), 256)


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )


def _field_paths(record: Column, max_depth: int) -> Column:
    """Return the sorted field paths down to ``max_depth``, traversing breadth-first. Array elements share one path."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        fields = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        elements = try_variant_get(parent["value"], "$", "array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat_ws(".", parent["path"], entry["key"]), entry["value"]
                ),
            ),
            transform(
                elements,
                lambda element: make_node(concat(parent["path"], lit("[]")), element),
            ),
            array(),
        )

    def get_descendant_paths(parents: Column, depth: int) -> Column:
        children = flatten(transform(parents, get_children))
        if depth == 1:
            return children["path"]
        return let(
            children,
            lambda nodes: concat(nodes["path"], get_descendant_paths(nodes, depth - 1)),
        )

    return sort_array(
        array_distinct(
            get_descendant_paths(array(make_node(lit("$"), record)), max_depth)
        )
    )


def _read(record: Column, layout: Layout) -> Column:
    def get_string(source: Column, name: str) -> Column:
        return coalesce(try_variant_get(source, f"$.{name}", "string"), lit(""))

    def build_turn(source: Column, mapping: TurnMapping) -> Column:
        role = (
            get_string(source, mapping.role_field)
            if mapping.role_field
            else lit(mapping.role)
        )
        role = coalesce(_look_up(layout.roles, role), role) if layout.roles else role
        appended = (
            [nullif(get_string(source, mapping.appended), lit(""))]
            if mapping.appended
            else []
        )
        return struct(
            role.alias("role"),
            concat_ws("\n\n", get_string(source, mapping.text), *appended).alias(
                "text"
            ),
        )

    def extract_turns(mapping: TurnMapping) -> Column:
        sources = (
            try_variant_get(record, f"$.{mapping.each}", "array<variant>")
            if mapping.each
            else array(record)
        )
        turns = coalesce(
            transform(sources, lambda source: build_turn(source, mapping)), array()
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if mapping.optional
            else turns
        )

    start_index = (
        try_variant_get(record, f"$.{layout.number_field}", "long")
        if layout.number_field
        else lit(0)
    )
    return transform(
        concat(*map(extract_turns, layout.parts)),
        lambda turn, index: struct(
            (start_index + index).cast("long").alias("turn"),
            turn["role"].alias("role"),
            turn["text"].alias("text"),
        ),
    )
