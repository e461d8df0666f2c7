"""Byte-level BPE encoding and decoding of a text column, without a shuffle. See ``transducer`` for the algorithm."""

import base64
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from coppice.llm.arrays import cut, counts_to_offsets, slices_by_size, from_binary_array
from coppice.llm.frames import Columns, column, once_per_worker, with_text_columns
from coppice.llm.text import Texts
from coppice.llm.transducer import SINGLE_BYTES, Transducer, Utf8StreamDecoder
from coppice.llm.word_memo import MAX_CACHE_BYTES, TOKEN_LIST_TYPE, WordTokenCache

# GPT-2-style pre-tokenization: contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 64 << 20
TOKENS_PER_FEED = 512
TOKENS_PER_LOOKUP = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-id mapping from a rank file, where each line holds a base64-encoded token and its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    text_column: str = "text",
    round_trip: bool = False
) -> DataFrame:
    """Tokenize each text in full into ``token_ids``. With ``round_trip``, also decode the ids into ``decoded``.

    Within each match of ``SPLIT_PATTERN``, lower ids merge first. There are no special tokens. Null text is treated
    as empty and produces no ids. The row count is preserved, and existing columns with the same names are replaced.
    """
    get_codec = once_per_worker(
        docs.sparkSession,
        lambda vocab: (_build_encoder(vocab), _build_decoder(vocab)),
        _validate_ranks(ranks),
    )

    def init_task() -> Callable[[pa.Array], Columns]:
        encoder, decode_lists = get_codec()

        def encode_batch(texts: pa.Array) -> Columns:
            ids = encoder.encode(Texts.of(texts))
            return {
                "token_ids": ids,
                "decoded": decode_lists(ids) if round_trip else None,
            }

        return encode_batch

    schema = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return with_text_columns(docs, text_column, schema, init_task, MAX_CACHE_BYTES)


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` text column. A null list is treated as empty.

    Null ids, unknown ids and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_decoder = once_per_worker(
        df.sparkSession, _build_decoder, _validate_ranks(ranks)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_decoder(), batches)

    return df.withColumn(
        "decoded",
        F.arrow_udf(decode_batches, "string")(column(ids_column).cast("array<long>")),
    )


def _validate_ranks(ranks: Mapping[bytes, int]) -> dict[bytes, int]:
    if not all(byte in ranks for byte in SINGLE_BYTES):
        raise ValueError("A byte-level vocabulary has a token for every single byte.")
    if sum(map(len, ranks)) + 8 * max(ranks.values()) > MAX_VOCABULARY_BYTES:
        raise ValueError("The vocabulary is too large to send to every task.")
    return dict(ranks)


def _build_encoder(ranks: Mapping[bytes, int]) -> WordTokenCache:
    # This regex engine's Unicode tables match tiktoken's. Newer tables would split recently added letters differently.
    encode_piece = Transducer(ranks).encode
    pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def encode_words(words: list[str]) -> pa.Array:
        ids = [
            [
                token
                for piece, _ in pre_tokenize(word)
                for token in encode_piece(piece.encode())
            ]
            for word in words
        ]
        return pa.array(ids, TOKEN_LIST_TYPE)

    return WordTokenCache(encode_words)


def _build_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(ranks.values()) + 1
    tokens = pa.array(
        [
            id_to_token.get(rank, "\N{REPLACEMENT CHARACTER}".encode())
            for rank in range(unknown_id + 1)
        ]
    )
    utf8_decoder = Utf8StreamDecoder()

    def decode_slice(id_lists: pa.Array, counts: np.ndarray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, token_offsets = from_binary_array(
            tokens.take(np.where((0 <= ids) & (ids < unknown_id), ids, unknown_id))
        )
        rows, chunk_starts, chunk_sizes = cut(counts, TOKENS_PER_FEED)
        offsets = token_offsets[counts_to_offsets(chunk_sizes)]
        texts = [[] for _ in counts]
        for row, start, end, is_last in zip(
            rows, offsets, offsets[1:], chunk_starts + chunk_sizes == counts[rows]
        ):
            texts[row].append(utf8_decoder.feed(data[start:end].tobytes()))
            if is_last:
                texts[row].append(utf8_decoder.finish())
        return pa.array(map("".join, texts), pa.string())

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = [
            decode_slice(id_lists[rows], counts[rows])
            for rows in slices_by_size(counts, TOKENS_PER_LOOKUP)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    return decode_lists
