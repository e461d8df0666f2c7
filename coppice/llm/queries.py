"""Queries that run the corpus operators with production settings on full tables in a Parquet directory.

Texts and token ids are reported as digests, so that two runs can be compared without storing either. Vocabulary
files are read from the directory set in the ``TOKENIZER_DIR`` environment variable. The DuckDB statements are
brute-force reference implementations used by the tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm import byte_bpe, packing, warc
from coppice.llm.embedding_dedup import near_duplicate_vectors
from coppice.llm.jaccard_join import near_duplicates
from coppice.llm.labelled import labelled_sample
from coppice.llm.quality_classifier import QualityModel, fit_quality
from coppice.llm.quality_rules import judge_quality
from coppice.llm.substring_dedup import remove_repeated_windows
from coppice.llm.suffix_dedup import remove_repeated_bytes
from coppice.llm.toxicity import ToxicityModel, fit_toxicity
from coppice.sources.tables import read_table
from coppice.sources.workspace import create_scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 4_096

# Predicates selecting each classifier's holdout set, whose labels are excluded from training.
QUALITY_HOLDOUT = "crc32(string(doc_id)) % 5 <=> 0"
TOXICITY_HOLDOUT = "crc32(string(doc_id)) % 3 <=> 1"


def train_quality_classifier(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``sf_dir``, excluding the holdout set."""
    return fit_quality(_training_sample(spark, sf_dir, "quality", QUALITY_HOLDOUT))


def train_toxicity_classifier(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``sf_dir``, excluding the holdout set."""
    return fit_toxicity(_training_sample(spark, sf_dir, "toxic", TOXICITY_HOLDOUT))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Run ``packing.tokenize_and_split`` with the word-level vocabulary and add a CRC-32 of each piece's token ids."""
    pieces = packing.tokenize_and_split(
        docs,
        _vocabulary_path("word_bpe_49k.json"),
        SEQUENCE_TOKENS,
        end_id=1,
        by_word=True,
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_bytes"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = train_quality_classifier(spark, sf_dir).score(_read_texts(spark, sf_dir))
    return scored.select(*_prediction_columns(QUALITY_HOLDOUT, QUALITY_THRESHOLD))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = train_toxicity_classifier(spark, sf_dir).score(_read_texts(spark, sf_dir))
    return scored.select(*_prediction_columns(TOXICITY_HOLDOUT, TOXICITY_THRESHOLD))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, base rule result, and whether it is an inlier for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = judge_quality(read_table(spark, sf_dir, "documents"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM placed WINDOW later AS (PARTITION BY row_no ORDER BY place)),
repeated AS (
    SELECT row_no, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches and connected component, using cosine similarity >= 0.93 within its label."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, using Jaccard similarity >= 0.9 on sets of 3-word shingles."""
    return near_duplicates(_read_texts(spark, sf_dir), shingle_words=3, threshold=0.9)


SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT row_no, doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM split),
shingles AS (
    SELECT DISTINCT row_no, doc_id, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later) AS shingle
    FROM placed WINDOW later AS (PARTITION BY row_no ORDER BY place) QUALIFY place <= greatest(n - 3, 0)),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.row_no, b.row_no, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (SELECT doc_id, doc_id AS node FROM split UNION SELECT doc_id, other FROM reached JOIN links ON node = one)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE row_no = split.row_no) AS n_shingles,
       (SELECT min(node) FROM reached WHERE doc_id = split.doc_id) AS component_id
FROM split
"""


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_read_texts(spark, sf_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


BYTE_DEDUP_SQL = """
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents),
placed AS (SELECT row_no, doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(byte, '') OVER ahead AS content
    FROM placed WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, len(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS late FROM windows),
covered AS (
    SELECT row_no, place, byte, bool_or(late) OVER (own ROWS 49 PRECEDING) IS TRUE AS removed,
           bool_or(late) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) IS TRUE AS follows_removed
    FROM judged WINDOW own AS (PARTITION BY row_no ORDER BY place))
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM split LEFT JOIN covered USING (row_no) GROUP BY row_no, doc_id
"""


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return counts and a digest of the remaining words."""
    single_spaced = F.trim(F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    deduplicated = remove_repeated_windows(_read_texts(spark, sf_dir), window=13)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


WORD_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT row_no, doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content
    FROM placed WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, place + 13 <= n AND doc_id > min(doc_id) OVER (PARTITION BY content) AS late FROM windows),
covered AS (
    SELECT row_no, place, word, bool_or(late) OVER behind IS TRUE AS removed
    FROM judged WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row_no) GROUP BY row_no, doc_id
"""


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's multilingual BPE token count, with digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(_read_texts(spark, sf_dir), ranks, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return each piece's sequence id and offset."""
    return packing.pack_pieces(
        build_training_pieces(_read_texts(spark, sf_dir)).drop("token_bytes"),
        SEQUENCE_TOKENS,
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives, storing duplicate payloads as revisit records, and read them back."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(
        read_table(spark, sf_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    index = warc.build_archive_index(warc.read_archives(spark, archive_dir))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


ARCHIVED_PAGES_SQL = """
WITH grouped AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS response
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(regexp_extract_all(bits, '.{5}'),
           lambda five: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || five)::INT + 1]), '') AS payload_digest,
       if(page_id IS DISTINCT FROM response, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', response, NULL) AS refers_to, NULL::VARCHAR AS problem
FROM grouped
"""


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _training_sample(
    spark: SparkSession, sf_dir: str, label: str, holdout: str
) -> DataFrame:
    return labelled_sample(
        _read_texts(spark, sf_dir),
        read_table(spark, sf_dir, "labels").filter(~F.expr(holdout)),
        label,
    )


def _prediction_columns(holdout: str, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        F.expr(holdout).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
