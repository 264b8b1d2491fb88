"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input schema and recompute
``n_chars`` for modified texts. Operators receive only the columns they need, so extra columns pass through
without name collisions. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

import argparse
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct, when

from storymill.llm.frames import materialize_to_storage
from storymill.llm.language import identify_languages, train_language_models
from storymill.llm.mixing import mix_sources, build_mixed_documents
from storymill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from storymill.llm.packing import assemble_sequences, pack_pieces
from storymill.llm.queries import STANDARD_MIX, build_packing_vocabulary, read_documents
from storymill.llm.substrings import remove_duplicate_spans
from storymill.schemas import quoted
from storymill.session import get_session
from storymill.sources.scratch import delete_materialized

# Shorter duplicate spans are mostly common phrases, and removing them would fragment valid documents.
PASSAGE_WORDS = 50


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on rows labelled with ``lang`` and drop documents with no confident match.

    Texts that are null or contain no letters are dropped. A null ``lang`` or ``doc_id`` is allowed, and duplicate
    rows are kept or dropped together. If no row has a ``lang``, the result is empty.
    """
    models = train_language_models(docs)
    return _apply_operator(
        docs, lambda df: identify_languages(df, models).where(~col("rejected"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the smallest id.

    Rows with the same id are reduced to one. Rows with a null id or no words are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also occur in a document with a smaller id, and drop emptied documents.

    Rows with a null id or no words pass through unchanged. Rows sharing an id are not deduplicated against each other.
    """
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    return _apply_operator(
        docs, lambda df: remove_duplicate_spans(df, PASSAGE_WORDS).where(should_keep)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample the corpus to the same total size, with source weights cycling through 5, 2 and 1.

    A document appears once each time it is sampled and keeps its id. Texts without words are never sampled.
    A null source is treated as a separate source, and null or duplicate ids are allowed.
    """
    # Packing redistributes the documents anyway, so multiple shards would only split them at shard boundaries.
    mix_config = replace(STANDARD_MIX, shards=1)
    return _apply_operator(
        docs, lambda df: build_mixed_documents(mix_sources(df, mix_config))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences that each preserve the source mix; ``doc_ids`` lists their documents.

    A null or empty text is encoded as just the end token. Null or duplicate ids and sources are packed normally.
    """
    vocabulary = build_packing_vocabulary()
    return assemble_sequences(pack_pieces(docs, vocabulary), pad_id=vocabulary.end_id)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in the folder. Each is written as Parquet and read by the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result = materialize_to_storage(stage(spark, docs, sf_dir))
        delete_materialized(docs)
        docs = result
    return docs


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and restore the input schema, keeping the operator's output rows and text."""
    passthrough = struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).alias("others")
    result = operator(
        docs.select(
            "doc_id",
            "text",
            "source",
            octet_length("text").alias("old_bytes"),
            passthrough,
        )
    )
    output_columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in output_columns:
        length_changed = octet_length("text") != col("old_bytes")
        output_columns["n_chars"] = when(length_changed, length("text")).otherwise(
            output_columns["n_chars"]
        )
    return result.select(
        *(column.alias(name) for name, column in output_columns.items())
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="path or URI of the folder that holds documents.parquet"
    )
    parser.add_argument(
        "output", help="path or URI of a new Parquet folder for the sequences"
    )
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
