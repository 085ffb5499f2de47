"""Language identification using character n-grams and bit-sliced Bloom filters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct

from millwright.functions.sql import literal, quote, unique_name
from millwright.llm.arrays import (
    HASH_MULTIPLIERS,
    lengths_to_offsets,
    chunked_udf,
    chunks,
    to_struct_array,
    mix_hashes,
)
from millwright.llm.frames import sanitize_text, uniform, with_struct_fields
from millwright.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 5
# Minimum relative frequency of an n-gram in a language. Its inverse caps the n-grams per filter.
_MIN_NGRAM_FREQUENCY = 1e-5
# Exclude n-grams that are this many times as frequent in another language, e.g. from quotations.
_DOMINANCE_RATIO = 4
_SLOT_BITS = 20
_NUM_HASHES = 3
_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language, bit-sliced so that each slot stores one bit per language.

    ANDing an n-gram's slots gives a bitmask of all languages that contain it. The slots use
    1 MiB per eight languages, regardless of corpus size.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngram_hashes: Mapping[str, np.ndarray]) -> LanguageFilters:
        """Build filters from each language's n-gram hashes. Earlier languages win ties."""
        slots = np.zeros((-(-len(ngram_hashes) // 8), 2**_SLOT_BITS), np.uint8)
        fill_ratios = np.zeros(len(ngram_hashes))
        for language_index, hashes in enumerate(ngram_hashes.values()):
            plane = slots[language_index // 8]
            bit = 1 << language_index % 8
            for slot_indices in _bloom_slots(hashes):
                plane[slot_indices] |= bit
            fill_ratios[language_index] = np.count_nonzero(plane & bit) / len(plane)
        return cls(tuple(ngram_hashes), slots, fill_ratios**_NUM_HASHES)

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's fraction of matching n-grams per language, and its n-gram count."""
        codes, offsets = _encode_letters(texts)
        # Popcounts per eight positions: one row per language, plus a final row for all n-grams.
        counts = np.zeros((len(self.languages) + 1, len(codes) // 8), np.uint8)
        for start in range(0, len(codes), _BATCH_SIZE):
            batch_counts = counts[:, start // 8 : (start + _BATCH_SIZE) // 8]
            for hashes, valid in _hash_ngrams(codes[start:], _BATCH_SIZE):
                masks = valid * np.uint8(255)
                for slot_indices in _bloom_slots(hashes):
                    masks = masks & self.slots.take(slot_indices, axis=1)
                matches = (
                    masks[i // 8] & (1 << i % 8) for i in range(len(self.languages))
                )
                batch_counts += np.bitwise_count(
                    [np.packbits(bits) for bits in (*matches, valid)]
                )
        sums = np.add.reduceat(counts, offsets[:-1] // 8, axis=1, dtype=np.int64)
        hits, totals = sums[:-1].T, sums[-1]
        # Correct for each Bloom filter's known false positive rate.
        hit_rates = hits / np.maximum(totals, 1)[:, None]
        fp_rates = self.false_positive_rates
        return ((hit_rates - fp_rates) / (1 - fp_rates)).clip(0, 1), totals

    def predict(self, texts: pa.Array) -> pa.StructArray:
        coverage, totals = self.coverage(texts)
        coverage = np.pad(coverage, ((0, 0), (0, 1)))
        best_indices = np.where(
            totals > 0, coverage.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(best_indices), score=coverage.max(axis=1)
        )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with non-letters set to 0, and the offsets of the texts.

    Each text is zero-padded to a multiple of 8.
    """
    lowercased = map(str.lower, texts.to_pylist())
    padded = [f" {text} {' ' * (-(len(text) + 2) % 8)}" for text in lowercased]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return codes * np.strings.isalpha(codes.view("<U1")), lengths_to_offsets(
        list(map(len, padded))
    )


def _hash_ngrams(
    codes: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield hashes and a validity mask for the first `size` positions.

    An n-gram is valid if it lies within one word, including the separator on either side.
    """
    size = min(size, len(codes))
    codes = np.pad(codes[: size + _MAX_NGRAM_LENGTH], (0, _MAX_NGRAM_LENGTH)).astype(
        np.uint64
    )
    is_letter = codes > 0
    hashes = np.ones(size, np.uint64)
    within_word = np.ones(size, bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes *= HASH_MULTIPLIERS[0]
        hashes += codes[offset : offset + size]
        if offset < 2:
            yield mix_hashes(hashes), is_letter[:size] | is_letter[
                offset : offset + size
            ]
        else:
            within_word = within_word & is_letter[offset - 1 : offset - 1 + size]
            yield mix_hashes(hashes), within_word


def _bloom_slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for probe in range(_NUM_HASHES):
        yield (hashes.view(np.int64) >> probe * _SLOT_BITS) & (2**_SLOT_BITS - 1)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), 2**20
            ):
                codes, _ = _encode_letters(texts)
                for hashes, valid in _hash_ngrams(codes, len(codes)):
                    ngrams, counts = np.unique(
                        hashes[valid].view(np.int64), return_counts=True
                    )
                    labels = pa.repeat(language, len(ngrams))
                    yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})


def learn_languages(
    docs: DataFrame,
    texts_per_language: int = 2000,
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageFilters:
    """Fit the filters on a hash sample of about `texts_per_language` distinct texts per label.

    Rows with a null or "und" label, or without letters, are ignored, and duplicates count once. If
    no rows remain, the filters are empty. Raises `ValueError` for more than `MAX_LANGUAGES` labels.
    """
    labeled_df = docs.selectExpr(
        f"CAST({quote(label_column)} AS string) AS lang",
        f"{sanitize_text(text_column)} AS text",
    ).filter(f"lang != '{UNDETERMINED}'")
    doc_counts_df = labeled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(doc_counts_df.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")
    sample_df = labeled_df.filter(
        f"{uniform('text')} * {_lookup_by_language(doc_counts)} < {texts_per_language}"
    )
    ngrams_df = sample_df.distinct().mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    counts_df = materialize(
        ngrams_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts_df.groupBy("lang").sum("n").collect())
    freqs_df = counts_df.selectExpr(
        "lang", "gram", f"n / {_lookup_by_language(totals)} AS share"
    )
    frequent_df = freqs_df.filter(f"share >= {_MIN_NGRAM_FREQUENCY}D").selectExpr(
        "*",
        f"{_DOMINANCE_RATIO} * share > max(share) OVER (PARTITION BY gram) AS typical",
    )
    vocabulary = frequent_df.filter("typical").select("lang", "gram").toArrow()
    return LanguageFilters.of(
        {
            language: vocabulary["gram"]
            .filter(pc.equal(vocabulary["lang"], language))
            .to_numpy()
            for language in doc_counts
            if language in totals
        }
    )


def _lookup_by_language(counts: Mapping[str, int]) -> str:
    entries = ", ".join(
        f"{literal(language)}, {count}L" for language, count in counts.items()
    )
    return f"CAST(map({entries}) AS map<string, long>)[lang]"


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the language with the highest n-gram coverage of the full text, and `score`.

    The score is that coverage, from 0 to 1. Ties go to the language with more labeled rows. Null
    texts and texts without letters get "und" with score 0, as do all texts if the filters are
    empty. Reads only the text column, row by row with no shuffle. Empty input gives empty output.
    """
    predict_udf = chunked_udf(filters.predict, "lang_pred string, score double", 2**19)
    return with_struct_fields(docs, predict_udf(expr(sanitize_text(text_column))))


def filter_known_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows for which `identify_language` detects a language with at least `min_score`.

    Rows are returned unchanged. If the filters contain no languages, texts cannot be scored, so
    only those without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(expr(sanitize_text(text_column)).rlike(r"\p{L}"))
    row_column = unique_name(docs.columns, "_row")
    scored_df = identify_language(
        docs.withColumn(row_column, struct("*")), filters, text_column
    )
    filtered_df = scored_df.filter(
        f"lang_pred != '{UNDETERMINED}' AND score >= {min_score}D"
    )
    return filtered_df.select(f"{row_column}.*")
