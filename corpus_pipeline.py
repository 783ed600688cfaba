"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Every stage handles nulls in any column, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barmill.llm import exact_copies, jaccard_join, language, packing, repeated_passages
from barmill.llm.queries import END_ID, SEQUENCE_TOKENS, WORD_VOCABULARY
from barmill.llm.tables import load
from barmill.llm.tokens import tokenize
from barmill.session import get_session
from barmill.sources.scratch import Workspace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts that are null, have no letters or match no language."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest id (nulls last)."""
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold of 0.8 on five-word shingles), keeping the lowest id per connected component."""
    return jaccard_join.drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, recompute ``n_chars`` and drop documents left empty."""
    deduplicated = repeated_passages.remove_repeated_text(docs, window=200)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into one row per chunk, with ``ids``, ``sequence_id`` and ``offset``. Null text is treated as empty."""
    chunks = packing.split_into_pieces(
        tokenize(docs, WORD_VOCABULARY), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet and read back by the next stage."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = source = load(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for name, stage in filter_stages:
            prev_docs, docs = docs, workspace.table(stage(spark, docs, sf_dir), name)
            if prev_docs is not source:
                workspace.release(prev_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    """Run the stages, and write a row per padded training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    packing.assemble_sequences(
        run(get_session(), args.data_dir), SEQUENCE_TOKENS
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
