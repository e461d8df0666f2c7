"""Convert raw documents to packed training sequences in five stages built on ``coppice.llm`` operators.

Every stage takes ``(spark, docs, sf_dir)``. ``docs`` must contain ``doc_id`` and ``text``; all stages except the last
preserve its columns, regardless of their names. ``sf_dir`` contains the ``documents`` and ``labels`` tables used to
train the two classifiers. Null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm import packing, queries
from coppice.llm.frames import column, store
from coppice.llm.jaccard_join import drop_near_duplicates
from coppice.llm.substring_dedup import remove_repeated_windows
from coppice.session import start_session
from coppice.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows whose text scores below the toxicity threshold, unchanged."""
    scored = queries.train_toxicity_classifier(spark, sf_dir).score(
        docs.select(F.struct("*").alias("row"), "text")
    )
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows whose text scores at or above the quality threshold, unchanged."""
    scored = queries.train_quality_classifier(spark, sf_dir).score(
        docs.select(F.struct("*").alias("row"), "text")
    )
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id from each connected component.

    Rows are linked if they share an id or have a Jaccard similarity of at least 0.8 on 5-word shingles.
    Texts with no words never match on similarity, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word windows that also occur in a document with a smaller id, and update ``n_chars``.

    Every row is kept, even if no words remain. Rows with nothing removed, such as those with a null id, are unchanged.
    """
    passthrough = F.struct(*map(column, docs.drop("text").columns)).alias("row")
    input_df = docs.select(
        "doc_id", "text", F.col("text").isNotNull().alias("has_text"), passthrough
    )
    text = F.when(F.col("has_text"), F.col("kept_text"))
    n_chars = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(
        F.col("row.n_chars")
    )
    updated_columns = {"text": text, "n_chars": n_chars}
    output_columns = [
        updated_columns.get(name, F.col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return remove_repeated_windows(input_df, window=13).select(*output_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ids and positions in packed 4,096-token sequences.

    Empty text produces a single piece containing the end token. Use ``packing.assemble_sequences`` to concatenate
    the pieces of each sequence.
    """
    return packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Filter, deduplicate and pack the documents of a folder of tables."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with start_session("corpus pipeline", {}) as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
