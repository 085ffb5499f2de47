"""Byte-level BPE encoding and decoding. The encoder uses an index of pair occurrences."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from millwright.functions.sql import quote
from millwright.llm.arrays import (
    lengths_to_offsets,
    chunked_udf,
    chunks,
    find_in_sorted,
    to_list_array,
    run_start_mask,
    sorted_distinct,
)
from millwright.llm.frames import sanitize_text, with_struct_fields

# Splits text into pre-tokens as byte-level tokenizers do. Merges never cross pre-token boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNASSIGNED = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
_NONE = -1
# Number of symbols looked up, or token ids decoded, per batch.
_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Serialized with each task; its size is independent of the data."""

    spellings: pa.Array
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a `tokenizers` JSON file. Raise ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, t))
            for t, i in ids.items()
            if t not in special_ids
        }
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = np.array(
            [(ids[left] << 32) + ids[right] for left, right in merges], np.int64
        )
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            byte_ids=np.array([ids[char] for char in char_to_byte], np.int32),
            special_ids=special_ids,
            pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs).astype(np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            token[key] for token in config["added_tokens"] for key in token_options
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its tokenizer character: itself if visible, else one from U+0100 upward."""
    code_points = count(256)
    return [
        chr(b if chr(b).isprintable() and b != 32 else next(code_points))
        for b in range(256)
    ]


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    index_bytes: int = 2**21,
) -> DataFrame:
    """Add `token_ids` by encoding the full text, without extra tokens, truncation or padding.

    Special tokens in the text map to their ids. Null or empty text yields no tokens. Rows are
    encoded independently without a shuffle, so duplicates and nulls in other columns have no
    effect, and empty input gives empty output. Each partition is processed in chunks of about
    `index_bytes` of text, with one pair index over each chunk's distinct pre-tokens.
    """
    encode_udf = chunked_udf(
        partial(encode_texts, vocabulary), "array<int>", index_bytes
    )
    return with_struct_fields(
        df, struct(encode_udf(expr(sanitize_text(text_column))).alias("token_ids"))
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` text column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    decode_udf = chunked_udf(partial(decode_ids, vocabulary), "string", _BATCH_SIZE)
    return df.withColumn("decoded", decode_udf(quote(ids_column)))


def round_trip(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    index_bytes: int = 2**21,
) -> DataFrame:
    """Replace the text column with `token_ids` and `decoded`, matching `encode` and `decode`.

    Also adds `token_bytes`, the ids packed in the little-endian uint32 format that trainers read.
    All steps run in the same Python worker, which streams results in chunks to reduce memory usage.
    """

    def encode_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in chunks(batch.columns[-1], index_bytes):
                ids = encode_texts(vocabulary, texts)
                token_bytes = pa.array(
                    row.values.to_numpy().astype("<u4").tobytes() for row in ids
                )
                columns = [
                    *batch.slice(row_offset, len(texts)).columns[:-1],
                    ids,
                    token_bytes,
                ]
                decoded = [
                    decode_ids(vocabulary, chunk) for chunk in chunks(ids, _BATCH_SIZE)
                ]
                yield pa.record_batch(
                    [*columns, pa.concat_arrays(decoded)], schema.names
                )
                row_offset += len(texts)

    added_schema = StructType.fromDDL(
        "token_ids array<int>, token_bytes binary, decoded string"
    )
    passthrough_columns = df.drop(text_column, *added_schema.names).columns
    # Use positional aliases because `mapInArrow` cannot handle some names, such as those with dots.
    alias_exprs = (
        f"{quote(name)} AS c{i}" for i, name in enumerate(passthrough_columns)
    )
    aliased_df = df.selectExpr(*alias_exprs, f"{sanitize_text(text_column)} AS text")
    schema = StructType([*aliased_df.drop("text").schema, *added_schema])
    return aliased_df.mapInArrow(encode_and_decode, schema).toDF(
        *passthrough_columns, *added_schema.names
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    special_encodings = [[token_id] for token_id in vocabulary.special_ids.values()]
    counter = count()
    pretoken_codes = defaultdict(counter.__next__, zip(vocabulary.special_ids, counter))
    sequences = [
        np.fromiter(
            map(pretoken_codes.__getitem__, pretokens), np.int32, len(pretokens)
        )
        for pretokens in _pieces(vocabulary, texts)
    ]
    pretoken_bytes = [
        pretoken.encode() for pretoken in list(pretoken_codes)[len(special_encodings) :]
    ]
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(pretoken_bytes), np.uint8)]
    merged = PairIndex(
        vocabulary, symbols, lengths_to_offsets(list(map(len, pretoken_bytes)))
    ).merge_all()
    encodings = pa.concat_arrays([pa.array(special_encodings, merged.type), merged])
    tokens = [encodings.take(sequence).values for sequence in sequences]
    return to_list_array(
        pa.concat_arrays(tokens), lengths_to_offsets(list(map(len, tokens)))
    )


def decode_ids(vocabulary: Vocabulary, sequences: pa.ListArray) -> pa.Array:
    ids = sequences.flatten().fill_null(_NONE).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.spellings))
    decoded_bytes = vocabulary.spellings.take(pa.array(ids, mask=is_unknown)).fill_null(
        b""
    )
    offsets = lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(to_list_array(decoded_bytes, offsets), b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _pieces(vocabulary: Vocabulary, texts: pa.Array) -> Iterator[list[str]]:
    """Yield the pre-tokens of each text. Each special token is a separate pre-token."""
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
    )
    unassigned_mask = pc.match_substring_regex(texts, _UNASSIGNED).to_pylist()
    for text, has_unassigned_chars in zip(texts.to_pylist(), unassigned_mask):
        pretokenize = (
            _pretokenize_with_library
            if has_unassigned_chars
            else _PRETOKENIZE_PATTERN.findall
        )
        pretokens = []
        for i, part in enumerate(special_pattern.split(text)):
            pretokens += [part] if i % 2 else pretokenize(part)
        yield pretokens


def _pretokenize_with_library(text: str) -> list[str]:
    """Pre-tokenize with `tokenizers`, since regex engines disagree on newer Unicode characters."""
    pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    return [text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)]


class PairIndex:
    """An index of mergeable pair positions, over pre-tokens stored as linked lists of symbols.

    Merges are applied in ascending rank order, each at all its positions at once. A merge only
    creates pairs with a later rank, so this is equivalent to merging each pre-token separately.
    """

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._vocabulary = vocabulary
        self._bounds = offsets
        # Both ends of every pre-token link to a shared sentinel node that holds no symbol.
        sentinel = len(symbols)
        self._symbols = np.append(symbols, np.int32(_NONE))
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before = np.arange(-1, sentinel, dtype=np.int32)
        self._after[offsets - 1] = self._before[offsets] = sentinel
        self._rank_at = np.full(sentinel + 1, _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, sentinel, _BATCH_SIZE):
            self._index(
                np.arange(start, min(start + _BATCH_SIZE, sentinel), dtype=np.int32)
            )

    def merge_all(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each pre-token."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        has_symbol = self._symbols != _NONE
        return to_list_array(
            self._symbols[has_symbol], lengths_to_offsets(has_symbol)[self._bounds]
        )

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions` by merge rank."""
        left = self._symbols[positions]
        right = self._symbols[self._after[positions]]
        match_indices, pair_indices = find_in_sorted(
            self._vocabulary.pairs, (left.astype(np.int64) << 32) + right
        )
        self._rank_at[positions] = _NONE
        ranks = self._vocabulary.pair_ranks[pair_indices]
        order = np.argsort(ranks)
        positions = positions[match_indices[order]]
        ranks = ranks[order]
        self._rank_at[positions] = ranks
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def _merge(self, rank: int) -> None:
        candidates = np.concatenate(self._positions.pop(rank))
        positions = np.sort(candidates[self._rank_at[candidates] == rank])
        if not len(positions):
            return
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        if overlaps.any():
            # When pairs overlap, as in "aaaaa", merge every other pair starting from the left.
            indices = np.arange(len(positions))
            positions = positions[
                (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
            ]
        right_positions = self._after[positions]
        self._symbols[positions] = self._vocabulary.merged_ids[rank]
        self._symbols[right_positions] = self._rank_at[right_positions] = _NONE
        self._after[positions] = self._after[right_positions]
        self._before[self._after[positions]] = positions
        self._index(
            sorted_distinct(np.concatenate([self._before[positions], positions]))
        )
