"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the SparkSession, the output of the previous stage, and the table directory.
All stages except the last preserve the input columns, including any extra ones. Empty input
produces empty output at every stage, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from millwright.functions.sql import unique_name
from millwright.llm.language import filter_known_languages, learn_languages
from millwright.llm.mixing import mix_sources
from millwright.llm.near_duplicates import drop_near_duplicates
from millwright.llm.queries import MIX_OPTIONS, read_table, with_token_digests
from millwright.llm.secrets import redact_secrets
from millwright.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches none of the labelled languages.

    A null `lang` only excludes the row from training. Duplicate rows are kept or dropped together.
    """
    return filter_known_languages(docs, learn_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of exact duplicate rows.

    Rows with no words or a null id are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` where the text changed. No rows are dropped."""
    original_col = unique_name(docs.columns, "_original")
    redacted_df = redact_secrets(docs.withColumn(original_col, col("text")))
    n_chars = expr(f"IF(text <=> {original_col}, n_chars, length(text))")
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to approximate its target."""
    return mix_sources(docs, **MIX_OPTIONS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, plus digests of the ids and the decoded text.

    Null text yields no tokens. Duplicates created by upsampling remain separate rows.
    """
    return with_token_digests(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
