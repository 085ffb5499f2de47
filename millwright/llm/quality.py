"""Quality rules as a short-circuit cascade, ordered by measured rejections per unit cost."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from time import perf_counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwright.functions.sql import literal
from millwright.llm.frames import (
    WORD_PATTERN,
    bounded_sample,
    let,
    sanitize_text,
    with_struct_fields,
)
from millwright.session import persisted

_PHRASE_WORDS = 5
_TIMING_RUNS = 2
_CLOCK_RESOLUTION = 1e-3


def _count_repeated_words(ngram_size: int) -> str:
    """Build SQL that counts the words covered by n-grams occurring more than once in the text."""
    terms = ", ".join(f"words[i + {offset}]" for offset in range(ngram_size))
    ngrams = f"transform(sequence(0, size(words) - {ngram_size}), i -> concat_ws(' ', {terms}))"
    is_duplicate = (
        "p.phrase IN (get(ordered, i - 1).phrase, get(ordered, i + 1).phrase)"
    )
    newly_covered = (
        f"transform(starts, (s, i) -> least({ngram_size}, s - get(starts, i - 1)))"
    )
    covered_count = let(
        f"aggregate({newly_covered}, 0L, (total, n) -> total + n)",
        ordered="sort_array(transform(phrases, (p, i) -> struct(p AS phrase, i AS start)))",
        starts=f"sort_array(filter(ordered, (p, i) -> {is_duplicate}).start)",
    )
    count_expr = let(
        f"IF(size(array_distinct(phrases)) = size(phrases), 0L, {covered_count})",
        phrases=ngrams,
    )
    return f"IF(size(words) <= {ngram_size}, 0L, {count_expr})"


def _count_characters(char_class: str) -> str:
    matches = f"regexp_extract_all(text, {literal(f'[{char_class}]+')}, 0)"
    return f"bigint(length(array_join({matches}, '')))"


# Metrics that rules can reference besides `text`. Each is SQL over the text and earlier metrics.
METRICS = {
    "words": f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)",
    "lines": f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(length(array_join(words, '')))",
    "n_symbols": _count_characters("#*$%&|<>"),
    "n_capitals": _count_characters(r"\p{Lu}"),
    "n_digits": _count_characters("0-9"),
    "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
    "n_repeat_words": _count_repeated_words(_PHRASE_WORDS),
}

# Each rule is a SQL condition under which a document is rejected.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbols": "100 * n_symbols > 8 * word_chars",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * size(lines)",
    "shouting": "2 * n_capitals > word_chars",
    "numbers": "2 * n_digits > word_chars",
    "teasers": "size(lines) > 2 AND "
    "2 * size(filter(lines, l -> endswith(l, '...') OR endswith(l, '…'))) > size(lines)",
    "placeholder": "text RLIKE '(?i)lorem ipsum'",
}


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and runtime in seconds, measured on a sample."""

    name: str
    selectivity: float
    cost: float


def profile_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 1000,
    text_column: str = "text",
) -> list[RuleProfile]:
    """Time rules on up to `sample_size` documents and sort by rejections per second, descending.

    Metrics in `report` are always computed, so they are excluded from a rule's cost. A rule that
    rejects nothing in the sample gets a pseudocount of 0.5, so such rules are ordered by cost.
    """
    sample = bounded_sample(
        docs.selectExpr(f"{sanitize_text(text_column)} AS text"), sample_size
    )
    precomputed = _required_metrics(" ".join(report))
    for name, sql in precomputed.items():
        sample = with_struct_fields(sample, expr(f"struct({sql} AS {name})"))
    with persisted(sample):
        n_rows, overhead = _timed_count(sample, "true")
        profiles = []
        for name, rule in rules.items():
            n_rejected, seconds = _timed_count(
                sample, let(rule, **_required_metrics(rule, precomputed))
            )
            cost = max(seconds - overhead, _CLOCK_RESOLUTION)
            profiles.append(
                RuleProfile(name, max(n_rejected, 0.5) / max(n_rows, 1), cost)
            )
    return sorted(profiles, key=lambda profile: -profile.selectivity / profile.cost)


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 1000,
    text_column: str = "text",
) -> DataFrame:
    """Add `kept`, `rejected_by` and the `METRICS` named in `report`.

    Rules run in `profile_rules` order and short-circuit on the first rejection, so later rules and
    their metrics are never computed. The sample determines only that order, and therefore which of
    several failing rules is reported. It does not affect `kept`.

    Null text is treated as empty, and therefore too short. A rule that evaluates to null does not
    reject the row. Rows are evaluated independently without a shuffle, so other nulls and duplicate
    rows have no effect. Empty input returns no rows.
    """
    if not rules:
        raise ValueError("give at least one rule")
    precomputed = _required_metrics(" ".join(report))
    when_clauses = (
        f"WHEN {let(rules[rule.name], **_required_metrics(rules[rule.name], precomputed))} "
        f"THEN {literal(rule.name)}"
        for rule in profile_rules(docs, rules, report, sample_size, text_column)
    )
    fields = [f"{name} AS {name}" for name in (*report, "rejected_by")]
    result_expr = let(
        f"struct({', '.join(fields)}, rejected_by IS NULL AS kept)",
        text=sanitize_text(text_column),
        **precomputed,
        rejected_by=f"CASE {' '.join(when_clauses)} END",
    )
    return with_struct_fields(docs, expr(result_expr))


def _required_metrics(
    expression: str, precomputed: Collection[str] = ()
) -> dict[str, str]:
    """Return the metrics `expression` uses directly or transitively, excluding `precomputed`."""
    used = set(re.findall(r"\w+", expression))
    for name, sql in reversed(METRICS.items()):
        if name in used and name not in precomputed:
            used.update(re.findall(r"\w+", sql))
    return {
        name: sql
        for name, sql in METRICS.items()
        if name in used and name not in precomputed
    }


def _timed_count(sample: DataFrame, condition: str) -> tuple[int, float]:
    """Return the number of rows matching `condition` and the fastest time across runs.

    The query is repeated because the first run includes compilation time.
    """
    runs = []
    for _ in range(_TIMING_RUNS):
        count_df = sample.selectExpr(f"count_if({condition})")
        start_time = perf_counter()
        runs.append((count_df.collect()[0][0], perf_counter() - start_time))
    return min(runs)
