"""Fuzzy matching of short license notices using exact seeds and bounded edit distance."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwright.llm.arrays import chunked_udf
from millwright.llm.frames import sanitize_text, with_struct_fields

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, with the maximum edit distance allowed for a match.

    Short license names are only a few edits apart, so the words in `name` must match exactly.
    """

    label: str
    phrase: str
    max_edits: int = 0
    name: str = ""


# License names that match in any context, with no edits allowed.
NAME_NOTICES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
# The names above, plus standard notice phrases for well-known licenses.
NOTICES = (
    *NAME_NOTICES,
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person", 4),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "apache license version 2 0", 2),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("gfdl", "gnu free documentation license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "under the bsd license", 2, "bsd"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("isc", "permission to use copy modify and or distribute this software", 4),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 4
    ),
    Notice("cc0", "cc0 1 0 universal", 1, "cc0"),
    Notice("cc-by", "licensed under cc by", 2, "cc by"),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "licensed under cc by nc", 2, "by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nd", "licensed under cc by nd", 2, "by nd"),
    Notice("cc-by-nd", "creative commons attribution noderivatives", 3),
    Notice("cc-by-sa", "licensed under cc by sa", 2, "by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("proprietary", "all rights reserved", 1),
)

_MENTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MENTION_TYPE)})
_RESULT_DDL = (
    "n_words long, notices "
    "array<struct<label: string, phrase: string, word: long, start: long, end: long, edits: int>>"
)


def find_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Add `n_words` and `notices`, an ordered array of all license mentions in the full text.

    Each mention has the notice's `label` and `phrase`, the index of its first `word`, its `start`
    and `end` code point offsets in the original text, and its number of `edits`. Matching ignores
    ASCII case, punctuation and line breaks. If one phrase is a prefix of another, as with license
    variants, only the longer match is reported, unless the shorter phrase allows no edits.

    Null or empty texts have no words or mentions. Rows are scanned independently with no shuffle,
    so duplicate rows and nulls in other columns have no effect. Empty input gives empty output.
    """
    if not notices or any(
        len(_normalize_text(n.phrase)) <= 2 * n.max_edits + 2 for n in notices
    ):
        raise ValueError(
            "give at least one notice, each over twice as long as its edits"
        )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(NoticeSearch(notices).scan, texts.to_pylist()), _RESULT_TYPE
        )

    return with_struct_fields(
        docs,
        chunked_udf(scan_batch, _RESULT_DDL, 2**23)(expr(sanitize_text(text_column))),
    )


def _normalize_text(text: str) -> str:
    """Lowercase ASCII letters and join words with single spaces, adding a space at each end."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


class NoticeSearch:
    """Finds notices by matching exact seeds and verifying the candidates.

    A phrase allowing k edits is split into k + 1 seeds, so every match contains an unchanged seed.
    """

    def __init__(self, notices: Sequence[Notice]) -> None:
        seeds = defaultdict(list)
        for notice in notices:
            phrase, n_seeds = (
                _normalize_text(notice.phrase).strip(" "),
                notice.max_edits + 1,
            )
            for start, stop in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[phrase[start:stop]].append((notice, stop, len(phrase) - stop))
        self._seeds = ahocorasick.Automaton()
        for seed, candidates in seeds.items():
            self._seeds.add_word(seed, candidates)
        self._seeds.make_automaton()
        self._verify = lru_cache(2**14)(_verify)

    def scan(self, text: str) -> dict:
        normalized = _normalize_text(text)
        matches = sorted(set(self._matches(normalized)), key=lambda match: match[:3])
        mentions = _resolve_mentions(text, matches) if matches else []
        return {"n_words": normalized.count(" ") - 1, "notices": mentions}

    def _matches(self, normalized: str) -> Iterator[tuple[int, int, int, Notice]]:
        """Yield (edits, start, end, notice) for each verified match. May yield duplicates."""
        for seed_end, candidates in self._seeds.iter(normalized):
            for notice, prefix_length, suffix_length in candidates:
                start = max(0, seed_end - prefix_length - notice.max_edits)
                window = normalized[
                    start : seed_end + suffix_length + notice.max_edits + 2
                ]
                if hit := self._verify(notice, window):
                    yield sum(
                        hit.fuzzy_counts
                    ), start + hit.start(), start + hit.end(), notice


def _verify(notice: Notice, window: str) -> regex.Match | None:
    """Return the closest whole-word match in `window` within `max_edits`, if it contains `name`."""
    phrase = regex.escape(_normalize_text(notice.phrase).strip(" "))
    for edits in range(notice.max_edits + 1):
        if match := regex.search(rf"(?<= )(?:{phrase}){{e<={edits}}}(?= )", window):
            return match if _normalize_text(notice.name) in f" {match[0]} " else None
    return None


def _resolve_mentions(
    text: str, matches: list[tuple[int, int, int, Notice]]
) -> list[tuple]:
    """Map matches, sorted best first, to original text offsets and drop superseded ones."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    word_offsets = list(
        accumulate((end - start + 1 for start, end in word_spans), initial=1)
    )
    mentions_by_word: dict[int, dict[Notice, tuple]] = defaultdict(dict)
    for edits, start, end, notice in matches:
        first, last = (
            bisect_right(word_offsets, offset) - 1 for offset in (start, end - 1)
        )
        nearby_words = range(2 * first - last, last + 1) if edits else [first]
        if not any(notice in mentions_by_word.get(word, ()) for word in nearby_words):
            span = (word_spans[first][0], word_spans[last][1])
            mentions_by_word[first][notice] = (
                notice.label,
                notice.phrase,
                first,
                *span,
                edits,
            )
    mentions = [
        mention
        for group in mentions_by_word.values()
        for notice, mention in group.items()
        if not (
            notice.max_edits
            and any(n.phrase.startswith(f"{notice.phrase} ") for n in group)
        )
    ]
    return sorted(mentions, key=lambda mention: (mention[2], mention))
