"""Run each operator with production settings on a folder of `<table>.parquet` exports."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, size

from millwright.functions.sql import literal, literals
from millwright.llm.bpe import Vocabulary, round_trip
from millwright.llm.frames import WHITESPACE_PATTERN
from millwright.llm.html.extraction import extract_main_text, learn_block_labeller
from millwright.llm.language import identify_language, learn_languages
from millwright.llm.licenses import NAME_NOTICES, find_licenses
from millwright.llm.mixing import cyclic_weights, plan_mix
from millwright.llm.near_duplicates import group_near_duplicates
from millwright.llm.quality import BASE_RULES, evaluate_quality
from millwright.llm.repeats import remove_repeats
from millwright.llm.search import quantize, top_k
from millwright.llm.secrets import RANDOM_KIND, SECRET_PATTERNS, find_secrets

# Source weights cycle through 5, 2 and 1, with a total budget of 150% of the corpus.
# No source is sampled more than twice.
MIX_OPTIONS = {"weights": cyclic_weights(5, 2, 1), "total": 1.5, "max_repeats": 2}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, source size and target, and sampled word count."""
    plan = plan_mix(read_table(spark, folder, "documents"), **MIX_OPTIONS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding by quantised inner product."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(pages, learn_block_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def with_token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace the text with `token_ids`, a token count, and digests of the ids and decoded text.

    The 50k byte-level vocabulary is read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR
    environment variable.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    encoded = round_trip(docs, Vocabulary.load(folder / "byte_bpe_50k.json"))
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2("token_bytes", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("token_bytes", "decoded")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = with_token_digests(read_table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-grams and return each document's word counts and cleaned-text digest."""
    cleaned = remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized = (
        f"trim(regexp_replace(nvl(text, ''), {literal(WHITESPACE_PATTERN)}, ' '))"
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized}, 256) AS kept_sha256"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics, whether it fails a base rule, and whether it is kept."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read_table(spark, folder, "documents"), report=metrics)
    base_failed = f"{' OR '.join(BASE_RULES.values())} AS base_failed"
    return evaluated.selectExpr("doc_id", *metrics, base_failed, "kept")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document secret counts by known pattern, their span digest, and all spans."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = (
        f"bigint(size(filter(secrets, s -> s.kind = '{k}'))) AS n_{k}"
        for k in SECRET_PATTERNS
    )
    known_spans = format_spans(f"filter(secrets, s -> s.kind != '{RANDOM_KIND}')")
    return find_secrets(
        read_table(spark, folder, "documents"), whole_matches=True
    ).selectExpr(
        "doc_id",
        *counts,
        f"sha2({known_spans}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("held_out", expr("crc32(string(doc_id)) % 3 <=> 1"))
    predictions = identify_language(docs, learn_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's explicit license name positions, all labels, and best match score."""

    def format_labels(notices: str) -> str:
        return f"array_join(sort_array(array_distinct({notices}.label)), ',')"

    name_matches = f"filter(notices, n -> n.phrase IN ({literals(notice.phrase for notice in NAME_NOTICES)}))"
    annotated = find_licenses(read_table(spark, folder, "documents"))
    return annotated.withColumn("named", expr(name_matches)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.word) AS first_word",
        "array_max(named.word) AS last_word",
        f"{format_labels('named')} AS base_labels",
        f"{format_labels('notices')} AS labels",
        "nvl(array_max(transform(notices, n -> 1 - n.edits / length(n.phrase))), 0) AS score",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one kept."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
