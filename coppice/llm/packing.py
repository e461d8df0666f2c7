"""Tokenize documents and pack them into training sequences, splitting only documents that exceed the capacity."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coppice.functions.values import array_literal
from coppice.llm.arrays import to_binary_array, cut, to_list_array, counts_to_offsets
from coppice.llm.byte_bpe import MAX_VOCABULARY_BYTES
from coppice.llm.frames import (
    CHUNK_BYTES,
    Columns,
    column,
    columns_except,
    once_per_worker,
    store,
    with_text_columns,
)
from coppice.llm.packing_plan import PackingPattern, plan_sequences
from coppice.llm.text import Texts
from coppice.llm.word_memo import MAX_CACHE_BYTES, TOKEN_LIST_TYPE, WordTokenCache
from coppice.sources.tables import create_small_table

# A control character that is rare in text and is tokenized as a separate word when surrounded by spaces.
WORD_SEPARATOR = "\x01"
# A length with n pieces gets this many times sqrt(n) hash buckets. Ten billion pieces give 800,000 buckets of 12,500.
SHARES_PER_ROOT = 8

SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, copies long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    *,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_bytes``
    (token ids as little-endian uint32). Null text is treated as empty and yields one piece containing ``end_id``.
    Rows with null or duplicate ids are processed normally. Other columns are ignored.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. ``by_word`` encodes each distinct word once, which is several
    times faster. It produces the same ids provided the tokenizer drops whitespace and splits both on whitespace and
    between letters and punctuation.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    if Path(tokenizer_path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError("The tokenizer is too large to send to every task.")
    get_encoders = once_per_worker(
        docs.sparkSession, _build_encoders, Path(tokenizer_path).read_text("utf-8")
    )

    def init_task() -> Callable[[pa.Array], Columns]:
        tokenizer, word_cache = get_encoders()

        def tokenize_batch(texts: pa.Array) -> Columns:
            if by_word:
                token_lists = word_cache.encode(Texts.of(texts))
            else:
                token_lists = _encode_each(
                    tokenizer,
                    [text.decode(errors="replace") for text in texts.to_pylist()],
                )
            offsets = token_lists.offsets.to_numpy()
            ids = np.insert(
                token_lists.values.to_numpy().view("<u4"), offsets[1:], end_id
            )
            row_ids, _, lengths = cut(np.diff(offsets) + 1, capacity)
            return {
                "pieces": to_list_array(
                    to_binary_array(ids, counts_to_offsets(lengths)),
                    counts_to_offsets(np.bincount(row_ids)),
                )
            }

        return tokenize_batch

    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    chunk_bytes = MAX_CACHE_BYTES if by_word else CHUNK_BYTES
    encoded = with_text_columns(
        texts, "text", "pieces array<binary>", init_task, chunk_bytes
    )
    return encoded.select(
        "id", F.posexplode("pieces").alias("piece", "token_bytes")
    ).select(
        F.col("id").alias(id_column),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr("length(token_bytes) div 4").alias("length"),
        "token_bytes",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece whose ``length`` is between 1 and ``capacity``.

    Sequences are numbered from 0, are filled contiguously from offset 0 and hold at most ``capacity`` tokens. The
    new columns overwrite any with the same names, and are null for rows with a null or out-of-range length.

    One plan covers the whole corpus and is built from at most ``capacity`` counts (see ``packing_plan``). The n-th
    piece of a given length takes the plan's n-th slot for that length. To rank the pieces, each length is bucketed
    by row hash, with more buckets for more frequent lengths. This handles heavily skewed lengths and makes the
    result independent of input partitioning and row order.
    """
    row = F.struct(*columns_except(pieces, ["sequence_id", "offset"]))
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    hashed = pieces.select(
        row.alias("row"),
        length.alias("length"),
        F.xxhash64(*_hashable_columns(pieces)).alias("draw"),
    )
    materialized = store(hashed, "pieces")

    counts = dict(materialized.groupBy("length").count().collect())
    plan = plan_sequences(
        {n_tokens: count for n_tokens, count in counts.items() if n_tokens}, capacity
    )
    slots = create_small_table(pieces.sparkSession, _slots(plan), SLOT_SCHEMA)

    bucket_counts = [
        SHARES_PER_ROOT * math.isqrt(counts.get(n_tokens, 1))
        for n_tokens in range(capacity + 1)
    ]
    bucketed = materialized.withColumn(
        "share",
        F.pmod("draw", array_literal(bucket_counts, "array<long>")[F.col("length")]),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "share")
        .count()
        .select("length", "share", rank_offset.alias("earlier"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "share").orderBy("draw")) - 1
    )
    ranked = bucketed.join(bucket_offsets, ["length", "share"]).select(
        "row",
        F.col("length").alias("tokens"),
        (F.col("earlier") + rank_in_bucket).alias("rank"),
    )
    join_condition = F.expr(
        "tokens = length AND first_rank <= rank AND rank < end_rank"
    )
    return ranked.join(F.broadcast(slots), join_condition, "left").select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``pack_pieces`` sequence, with its ``token_bytes`` and the start ``offsets`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_bytes"))).alias(
        "parts"
    )
    grouped = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    concatenated = F.aggregate(
        "parts.token_bytes", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return grouped.select(
        "sequence_id",
        concatenated.alias("token_bytes"),
        F.col("parts.offset").alias("offsets"),
    )


def _build_encoders(definition: str) -> tuple[Tokenizer, WordTokenCache]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, WordTokenCache(partial(_encode_concatenated, tokenizer))


def _hashable_columns(df: DataFrame) -> list:
    return [
        column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = {}, 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, copies in pieces.items():
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * n_sequences
            yield length, first_rank, next_rank[length], sequence_id, copies, offset
            offset += length * copies
        sequence_id += n_sequences


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    """Encode one text. A single-item batch stays on the task's core, and the fast API skips character offsets."""
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    return pa.array([_ids(tokenizer, text) for text in texts], TOKEN_LIST_TYPE)


def _encode_concatenated(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    """Encode the words as one delimited string, which costs half as much as one tokenizer call per word."""
    separator_ids = _ids(tokenizer, WORD_SEPARATOR)
    ids = np.array(_ids(tokenizer, f" {WORD_SEPARATOR} ".join([*words, ""])), np.int32)
    separator_indices = np.flatnonzero(np.isin(ids, separator_ids))
    if len(separator_ids) != 1 or len(separator_indices) != len(words):
        return _encode_each(tokenizer, words)
    return to_list_array(
        np.delete(ids, separator_indices),
        np.append(0, separator_indices - np.arange(len(separator_indices))),
    )
