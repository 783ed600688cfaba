"""License scanning with ordered signature rules, implemented in Spark SQL.

A rule is a regular expression over a text's words. It is evaluated only on texts that contain its keywords, so most
texts skip every rule. When detections overlap, the higher priority wins. At equal priority, a detection contained in
another is dropped, and remaining ties go to the earlier rule.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from barmill.llm.rows import let

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
RESULT_COLUMNS = (
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
    "detections",
)

_BASE_PRIORITY = 40
_MAX_PRIORITY = 100
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_FIELDS = "label: string, priority: int, rank: int, base: boolean, gate: array<array<string>>, pattern: string"


@dataclass(frozen=True)
class Rule:
    """A license detection rule.

    Attributes:
        label: Label assigned to matches.
        priority: Confidence and specificity of a match, from 1 to 100.
        keywords: Keyword groups. The pattern is evaluated only if the text contains a word from every group.
        pattern: Regular expression over whole lowercase words separated by single spaces. ``~`` matches any one word.
    """

    label: str
    priority: int
    keywords: tuple[tuple[str, ...], ...]
    pattern: str


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from text in the format documented in ``license_rules.txt``."""
    lines = (
        line.split(maxsplit=3)
        for line in text.splitlines()
        if line.strip() and not line.startswith("#")
    )
    return [
        Rule(
            label,
            int(priority),
            tuple(tuple(group.split(",")) for group in keywords.split("+")),
            pattern,
        )
        for label, priority, keywords, pattern in lines
    ]


def load_default_rules() -> list[Rule]:
    """Load the rules bundled with the library."""
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan the full ``text`` of each row for licenses, and add or replace the result columns.

    The result columns are:

    - ``n_words``: Number of words in the text.
    - ``n_base``: Number of matches of ``phrases`` (base matches).
    - ``first_word``, ``last_word``: Word indices at which the first and last base matches start.
    - ``base_labels``: Labels of the base matches.
    - ``detections``: Unsuppressed matches, each with a ``label``, ``priority``, and ``start`` and ``end`` word index.
    - ``labels``: Labels of the detections and the base matches.
    - ``score``: Highest detection priority divided by 100.

    Word indices are zero-based. Labels are deduplicated, sorted and comma-separated.

    A null or empty text has no words, null indices, empty labels and a score of 0. All rows, including duplicates,
    and all other columns are preserved. Empty input produces empty output.

    Args:
        docs: DataFrame with a ``text`` column. Words are runs of digits, letters and non-ASCII characters, with A-Z
            lowercased.
        rules: Rules in tie-breaking order. Defaults to ``load_default_rules()``.
        phrases: Mapping from phrase to label. Phrase matches are reported even when a rule suppresses them.
    """
    base_rules = [
        Rule(
            label,
            _BASE_PRIORITY,
            tuple((word,) for word in phrase.split()),
            " ".join(map(re.escape, phrase.split())),
        )
        for phrase, label in phrases.items()
    ]
    signature_rules = load_default_rules() if rules is None else rules
    compiled_rules = [
        _compile_rule(rule, rank, rank >= len(signature_rules))
        for rank, rule in enumerate([*signature_rules, *base_rules])
    ]
    rule_array = from_json(
        lit(json.dumps(compiled_rules)), f"array<struct<{_RULE_FIELDS}>>"
    )
    keywords = sorted(
        {word for rule in compiled_rules for group in rule["gate"] for word in group}
    )
    first_group_keywords = sorted(
        {word for rule in compiled_rules for word in rule["gate"][0]}
    )
    keywords, first_group_keywords = (
        from_json(lit(json.dumps(words)), "array<string>")
        for words in (keywords, first_group_keywords)
    )
    text = coalesce("text", lit(""))

    def select_candidate_rules(keyword_hits: Column) -> Column:
        candidate_rules = F.filter(
            rule_array,
            lambda rule: forall(
                rule["gate"], lambda group: arrays_overlap(group, keyword_hits)
            ),
        )
        return when(
            arrays_overlap(keyword_hits, first_group_keywords), candidate_rules
        ).otherwise(array())

    def scan_words(words: Column) -> Column:
        matches_expr = let(
            let(array_intersect(words, keywords), select_candidate_rules),
            lambda candidate_rules: _find_matches(text, candidate_rules),
        )
        return let(
            matches_expr,
            lambda matches: let(
                _drop_suppressed_matches(matches),
                lambda detections: _build_result_struct(
                    size(words), matches, detections
                ),
            ),
        )

    # Unicode lowercasing is faster than lowercasing only A-Z. It preserves the word count and loses no keywords.
    scan_result = let(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), scan_words)
    return docs.drop(*RESULT_COLUMNS).select("*", inline(array(scan_result)))


def _compile_rule(rule: Rule, rank: int, is_base: bool) -> dict:
    """Compile a rule to match text in which each word is followed by its index, e.g. `` all:7 rights:8 reserved:9``."""
    pattern = rule.pattern.replace(" ", r":\d+ ").replace("~", "[^ :]+")
    keyword_groups = [[word.lower() for word in group] for group in rule.keywords]
    metadata = {
        "label": rule.label,
        "priority": rule.priority,
        "rank": rank,
        "base": is_base,
    }
    return {**metadata, "gate": keyword_groups, "pattern": rf" (?:{pattern}):\d+"}


def _find_matches(text: Column, rules: Column) -> Column:
    """Return all matches of ``rules``, sorted by start. Matches embed their word indices, which avoids counting words."""
    words = regexp_extract_all(
        translate(text, _UPPER, _UPPER.lower()), lit(WORD_PATTERN), 0
    )
    indexed_words = transform(
        words,
        lambda word, index: concat(lit(" "), word, lit(":"), index.cast("string")),
    )

    def build_match_struct(match: Column, rule: Column) -> Column:
        start = regexp_extract(match, r":(\d+)", 1).cast("long").alias("start")
        end = substring_index(match, ":", -1).cast("long").alias("end")
        return struct(
            start,
            end,
            *(rule[name].alias(name) for name in ("priority", "rank", "label", "base")),
        )

    def find_rule_matches(indexed_text: Column, rule: Column) -> Column:
        return transform(
            regexp_extract_all(indexed_text, rule["pattern"], 0),
            lambda match: build_match_struct(match, rule),
        )

    indexed_text = when(size(rules) > 0, array_join(indexed_words, ""))
    return sort_array(
        flatten(
            let(
                indexed_text,
                lambda bound_text: transform(
                    rules, lambda rule: find_rule_matches(bound_text, rule)
                ),
            )
        )
    )


def _suppresses(match: Column, other: Column) -> Column:
    overlaps = (match["start"] <= other["end"]) & (other["start"] <= match["end"])
    contains = (match["start"] <= other["start"]) & (other["end"] <= match["end"])
    wins_tiebreak = (match["end"] - match["start"] > other["end"] - other["start"]) | (
        match["rank"] < other["rank"]
    )
    has_same_priority = match["priority"] == other["priority"]
    return (overlaps & (match["priority"] > other["priority"])) | (
        has_same_priority & contains & wins_tiebreak
    )


def _drop_suppressed_matches(matches: Column) -> Column:
    """Drop matches suppressed by another match. Matches are compared only within groups of overlapping spans."""

    def find_group_starts(sorted_ends: Column) -> Column:
        indices = transform(matches, lambda _, index: index)
        return F.filter(
            indices,
            lambda index: (index == 0)
            | (matches[index]["start"] > get(sorted_ends, index - 1)),
        )

    def split_into_groups(group_starts: Column) -> Column:
        def slice_group(start: Column, index: Column) -> Column:
            return F.slice(
                matches,
                start + 1,
                coalesce(get(group_starts, index + 1), size(matches)) - start,
            )

        return transform(group_starts, slice_group)

    def resolve_overlaps(group: Column) -> Column:
        return F.filter(
            group, lambda match: ~exists(group, lambda other: _suppresses(other, match))
        )

    return flatten(
        transform(
            let(let(sort_array(matches["end"]), find_group_starts), split_into_groups),
            resolve_overlaps,
        )
    )


def _build_result_struct(
    n_words: Column, matches: Column, detections: Column
) -> Column:
    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_matches = F.filter(matches, lambda match: match["base"])
    values = (
        n_words.cast("long"),
        size(base_matches).cast("long"),
        array_min(base_matches["start"]),
        array_max(base_matches["start"]),
        format_labels(base_matches["label"]),
        format_labels(concat(base_matches["label"], detections["label"])),
        coalesce(array_max(detections["priority"]), lit(0)) / _MAX_PRIORITY,
        transform(detections, lambda detection: detection.dropFields("rank", "base")),
    )
    return struct(*(value.alias(name) for name, value in zip(RESULT_COLUMNS, values)))
