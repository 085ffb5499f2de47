"""Train the block labeller and apply it to a DataFrame of HTML pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import compress, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from millwright.llm.arrays import TokenizedTexts, chunked_udf
from millwright.llm.frames import bounded_sample, sanitize_text
from millwright.llm.html.examples import SyntheticPageGenerator, label_by_landmarks
from millwright.llm.html.lstm import Pass, Weights, fit
from millwright.llm.html.markup import PATH_BITS, Block, extract_leaf_blocks, path_of

_WORD_HASH_BUCKETS = 128
_PATH_BYTES = -(-3 * PATH_BITS // 8)
_GENERATOR_WORDS = 50_000
_CHUNK_BYTES = 2**19
_ARTICLE_PATH = path_of("<article>")


def _encode_tag_paths(block: Block) -> bytes:
    """Pack the full, inner and own tag paths as bytes. The inner one omits page-wide wrappers."""
    element = block.element
    inner_path = element.inner & ~block.page_path
    return (
        element.path | inner_path << PATH_BITS | element.own << 2 * PATH_BITS
    ).to_bytes(_PATH_BYTES)


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Build per-block features: tag paths, hashed bag of words, text statistics and DOM position."""
    packed_paths = b"".join(map(_encode_tag_paths, blocks))
    path_features = np.unpackbits(
        np.frombuffer(packed_paths, np.uint8).reshape(-1, _PATH_BYTES), axis=1
    )

    words = TokenizedTexts.split(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    word_counts = np.maximum(words.counts, 1)[:, None]
    buckets = (words.hashes() % _WORD_HASH_BUCKETS).view(np.int64)
    buckets += np.repeat(np.arange(len(blocks)) * _WORD_HASH_BUCKETS, words.counts)
    bucket_counts = np.bincount(
        buckets, minlength=len(blocks) * _WORD_HASH_BUCKETS
    ).reshape(-1, _WORD_HASH_BUCKETS)

    raw_features = [
        (b.link_share, b.text[-1:] in ".!?", b.climb, b.rise) for b in blocks
    ]
    link_density, ends_sentence, climb, rise = np.reshape(raw_features, (-1, 4)).T[
        ..., None
    ]
    text_features = [link_density, ends_sentence, np.log(word_counts.clip(max=200)) / 3]
    position_features = [climb > np.arange(3), rise > np.arange(-1, 4)]
    return np.hstack(
        [
            path_features,
            bucket_counts / word_counts,
            *text_features,
            *position_features,
        ],
        dtype=np.float32,
    )


def truncate_at_article_end(blocks: list[Block]) -> list[Block]:
    """Drop blocks after the last `<article>` block if most of the text is inside `<article>`."""
    article_indices = [
        i for i, block in enumerate(blocks) if block.element.path & _ARTICLE_PATH
    ]
    if 2 * sum(len(blocks[i].text) for i in article_indices) > sum(
        len(block.text) for block in blocks
    ):
        return blocks[: article_indices[-1] + 1]
    return blocks


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier with a fixed size of about 150 kB."""

    weights: Weights

    def main_texts(self, pages: pa.Array) -> pa.Array:
        parsed_pages = [extract_leaf_blocks(page) for page in pages.to_pylist()]
        lengths = np.array([len(blocks) for blocks in parsed_pages])
        features = block_features(
            [block for blocks in parsed_pages for block in blocks]
        )
        is_main = Pass(self.weights, features, lengths).logits > 0
        texts = (
            "\n".join(
                block.text
                for block in truncate_at_article_end(list(compress(blocks, labels)))
            )
            for blocks, labels in zip(
                parsed_pages, np.split(is_main, np.cumsum(lengths))
            )
        )
        return pa.array(texts, pa.string())


def fit_block_labeller(
    pages: Sequence[str],
    num_synthetic_pages: int = 2500,
    steps: int = 1000,
    seed: int = 0,
) -> BlockLabeller:
    """Train on the `pages` that have landmarks, plus synthetic pages built from corpus words."""
    parsed_pages = [extract_leaf_blocks(page) for page in pages]
    words = (
        word
        for blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
    )
    generator = SyntheticPageGenerator(list(islice(words, _GENERATOR_WORDS)), seed)
    synthetic_examples = (generator.example() for _ in range(num_synthetic_pages))
    examples = [
        (block_features(blocks), np.array(labels))
        for source in (
            filter(None, map(label_by_landmarks, parsed_pages)),
            synthetic_examples,
        )
        for blocks, labels in source
    ]
    return BlockLabeller(fit(examples, steps, seed))


def learn_block_labeller(
    pages_df: DataFrame,
    sample_size: int = 200,
    max_chars: int = 200_000,
    html_column: str = "html",
) -> BlockLabeller:
    """Fit the labeller on a deterministic hash-based sample of at most `sample_size` pages.

    The sample is deduplicated, and pages longer than `max_chars` are dropped from it. If the input
    is empty or all pages are null, the labeller is trained on synthetic pages only.
    """
    sample_df = bounded_sample(
        pages_df.selectExpr(f"{sanitize_text(html_column)} AS html"), sample_size
    )
    training_df = sample_df.filter(f"length(html) <= {max_chars}").selectExpr(
        "collect_set(html) AS pages"
    )

    # Train in a task, where NumPy is single-threaded; more threads only contend on small matrices.
    def train(samples: pa.Array) -> pa.Array:
        buffer = BytesIO()
        np.savez(
            buffer,
            **fit_block_labeller(
                sorted(samples[0].as_py(), key=_page_sort_key)
            ).weights,
        )
        return pa.array([buffer.getvalue()])

    serialized_weights = training_df.select(
        arrow_udf(train, "binary")("pages")
    ).collect()[0][0]
    return BlockLabeller(dict(np.load(BytesIO(serialized_weights))))


def _page_sort_key(page: str) -> tuple[int, str]:
    """Return a deterministic, hash-based sort key that avoids grouping similar pages."""
    return crc32(page.encode()), page


def extract_main_text(
    pages_df: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with the article blocks from the full page, one per line.

    Each block is classified using all preceding and following blocks as context. Character
    references are decoded, whitespace within a block is collapsed, and `<br>` ends a block.
    Malformed HTML is parsed on a best-effort basis. A null or empty page, or one without an
    article, yields an empty string. Pages are processed independently without a shuffle, so
    duplicates and nulls in other columns have no effect, and empty input gives empty output.
    """
    extract_udf = chunked_udf(labeller.main_texts, "string", _CHUNK_BYTES)
    return pages_df.withColumn("text", extract_udf(expr(sanitize_text(html_column))))
