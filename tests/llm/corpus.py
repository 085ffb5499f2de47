"""Small test corpora and the edge cases that every operator must handle."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\x00",
    "😀 é\xa0ü \u2003 x\x1fy",
    " lead and trail ",
]

# Names that the operators use for their own columns and variables.
CLASHING_COLUMNS = (
    "_record _row _salt _source _share _spans _turn _lost _original shard doc node others "
    "words lines body wide reach items code count gram n i m s t x"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential document IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    column_exprs = (f"'{name}' AS {name}" for name in (*CLASHING_COLUMNS, *extra_names))
    return df.selectExpr("*", *column_exprs, "map(1, 2) AS `odd.name`")


def assert_clashing_columns_intact(df: DataFrame) -> None:
    rows = df.select(*CLASHING_COLUMNS, "`odd.name`").collect()
    assert rows and all(list(row) == [*CLASHING_COLUMNS, {1: 2}] for row in rows)


def write_table(df: DataFrame, folder, name: str = "documents") -> str:
    """Write `df` as a Parquet table in `folder`, and return the folder."""
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
