import codecs
import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coppice.llm import byte_bpe, queries
from coppice.llm.transducer import SINGLE_BYTES, Transducer, Utf8StreamDecoder
from tests.llm.support import (
    make_df,
    make_mixed_script_texts,
    make_edge_case_corpus,
    sort_rows,
)

UTF8_EDGE_CASES = st.lists(
    st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"),
    max_size=5,
)


@pytest.fixture(scope="module")
def ranks(vocabularies):
    return byte_bpe.read_ranks(f"{vocabularies}/byte_bpe_multi_50k.tiktoken")


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_cases_match_tiktoken_and_round_trip(spark, ranks):
    rows = make_edge_case_corpus() + list(enumerate(make_mixed_script_texts()))
    reference = make_tiktoken_encoder(ranks)
    docs = make_df(spark, rows).withColumn("token_ids", F.lit("stale"))
    expected = [
        (doc_id, text, reference.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert sort_rows(
        byte_bpe.encode(docs, ranks, round_trip=True).collect()
    ) == sort_rows(expected)
    assert sort_rows(
        byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    ) == sort_rows(expected)


def test_pretokenization_matches_tiktoken_across_unicode_scripts(spark, ranks):
    # The contraction is one pre-token after a letter or digit, and two after any other symbol.
    code_points = [
        *range(0, 0xD800, 5),
        *range(0xE000, 0x20000, 5),
        *range(0x20000, 0x40000, 101),
    ]
    texts = [
        " ".join(f"{chr(cp)}'s" for cp in code_points[i : i + 100])
        for i in range(0, len(code_points), 100)
    ]
    encoded = byte_bpe.encode(make_df(spark, list(enumerate(texts))), ranks).select(
        "doc_id", "token_ids"
    )
    assert dict(encoded.collect()) == dict(
        enumerate(map(make_tiktoken_encoder(ranks).encode_ordinary, texts))
    )


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_random_merges_and_small_cache(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    for _ in range(40):
        tokens.append(rng.choice(tokens) + rng.choice(tokens[:12]))
    ranks = {
        token: rank
        for rank, token in enumerate(
            dict.fromkeys(SINGLE_BYTES + rng.sample(tokens, len(tokens)))
        )
    }
    transducer = Transducer(ranks, max_transitions=50)
    reference = make_tiktoken_encoder(ranks)
    for _ in range(100):
        word = "".join(rng.choices("abc", [4, 2, 1], k=rng.randint(1, 60)))
        assert transducer.encode(word.encode()) == reference.encode_ordinary(word)
    assert len(transducer.transitions) <= 50


def test_lookahead_is_bounded_for_long_inputs(ranks):
    transducer = Transducer(ranks)
    for pattern in (b"a", b" ", b"ab", b".", b"ha", "é".encode()):
        transducer.encode(pattern * 20_000)
    assert max(map(len, transducer.transitions)) <= 3 * max(map(len, ranks))


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(UTF8_EDGE_CASES.map(bytes), max_size=6))
def test_stream_decoder_matches_codec_for_any_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.finish()]) == codecs.decode(
        b"".join(chunks), errors="replace"
    )


def test_stream_decoder_emits_complete_characters_immediately():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "aé🙂".encode()] == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "🙂",
    ]


def test_invalid_token_ids_decode_to_replacement_characters(spark, ranks):
    rows = [
        (1, None),
        (2, []),
        (3, [ranks[b"a"], None, -1, 10**12]),
        (4, [ranks[b"\xc3"]]),
        (5, [ranks[b"\xa9"]]),
    ]
    decoded = byte_bpe.decode(
        make_df(spark, rows, "key int, token_ids array<long>", partitions=1), ranks
    )
    assert dict(decoded.drop("token_ids").collect()) == {
        1: "",
        2: "",
        3: "a" + "�" * 3,
        4: "�",
        5: "�",
    }


def test_empty_input_returns_no_rows(spark, ranks):
    assert byte_bpe.encode(make_df(spark, []), ranks, round_trip=True).collect() == []


def test_round_trip_query_hashes_token_ids_and_text(
    spark, small_tables, given_documents, ranks
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = zip(
        given_documents,
        make_tiktoken_encoder(ranks).encode_ordinary_batch(
            [text for _, text in given_documents]
        ),
    )
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for (doc_id, text), ids in encoded
    ]
    assert sort_rows(
        queries.byte_bpe_round_trip(spark, small_tables).collect()
    ) == sort_rows(expected)
