"""Expressions for parsing fields and numbers from the lines of a delimited file.

Spark's CSV reader maps fields by position and discards those beyond the schema. Landing files can
have reordered columns and extra fields that must be preserved, so lines are split here instead.
"""

from __future__ import annotations

import re

from millwright.functions.sql import full_match, literal

# Stricter than Spark's cast, which also accepts " 1 ", "1d", "inf" and hexadecimal.
_NUMBER = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN"

# Possessive quantifiers prevent a regex stack overflow on very long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def split_raw_fields(line: str, delimiter: str) -> str:
    """Split a line into an array of fields, preserving quotes and whitespace."""
    delimiter_regex = re.escape(delimiter)
    field_pattern = literal(
        f"({_QUOTED_FIELD}|[^{delimiter_regex}]*+){delimiter_regex}"
    )
    quoted_split = (
        f"regexp_extract_all(concat({line}, {literal(delimiter)}), {field_pattern}, 1)"
    )
    return f"""IF(contains({line}, '"'), {quoted_split}, split({line}, {literal(delimiter_regex)}, -1))"""


def unquote_field(field: str) -> str:
    """Strip enclosing quotes and unescape doubled ones. Improperly quoted fields are unchanged."""
    is_quoted = f"""startswith({field}, '"') AND {full_match(field, _QUOTED_FIELD)}"""
    inner_text = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"IF({is_quoted}, {inner_text}, {field})"


def split_fields(line: str, delimiter: str) -> str:
    """Split a line into an array of unquoted field values."""
    return f"transform({split_raw_fields(line, delimiter)}, field -> {unquote_field('field')})"


def header_differences(header: str, expected: str) -> list[str]:
    """Return select expressions for added and missing columns, given two arrays of column names."""
    return [
        f"sort_array(array_except(array_remove({header}, ''), {expected})) AS added_columns",
        f"sort_array(array_except({expected}, {header})) AS missing_columns",
    ]


def parse_number(text: str) -> str:
    """Parse a decimal string, NaN or Infinity as a double; null for anything else."""
    return f"IF({full_match(text, _NUMBER)}, try_cast({text} AS double), NULL)"


def parse_decimal_comma(text: str) -> str:
    """Parse a number with a decimal comma, such as "49,7", as a double; null for anything else."""
    has_comma = full_match(text, r"-?\d+,\d+")
    return f"IF({has_comma}, try_cast(replace({text}, ',', '.') AS double), NULL)"


def parse_rescued_data(payload: str = "_rescued_data") -> str:
    """Parse a rescued JSON object into a map of column name to string; null if it is malformed.

    `from_json` ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array with a sentinel object keyed by the payload's MD5 hash, and is accepted only if the
    sentinel parses as the second of exactly two elements.
    """
    wrapped_json = f"""concat('[', {payload}, ',{{"', md5({payload}), '":""}}]')"""
    items = f"from_json({wrapped_json}, 'array<map<string, string>>', map('allowSingleQuotes', 'false'))"
    is_valid = f"size(items) = 2 AND map_contains_key(items[1], md5({payload}))"
    return f"transform(array({items}), items -> IF({is_valid}, items[0], NULL))[0]"
