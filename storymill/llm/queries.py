"""Predefined queries that run each corpus operator over a full table in ``data_dir``.

They read ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) or ``embeddings.parquet``
(``vec_id``, ``embedding``), and reduce text and token ids to checksums for easy comparison.
Where a brute-force DuckDB SQL equivalent exists, it is defined next to the query and the tests compare the two.
"""

import zlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    md5,
    octet_length,
    sha2,
)

from storymill.llm import quality
from storymill.llm.embedding_duplicates import group_similar_vectors
from storymill.llm.language import identify_languages, train_language_models
from storymill.llm.mixing import MixConfig, mix_sources, repeating_weights
from storymill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from storymill.llm.packing import pack_pieces
from storymill.llm.scoring import score_documents
from storymill.llm.sharding import assign_shards, write_shards
from storymill.llm.substrings import remove_duplicate_spans
from storymill.llm.token_files import TokenFiles
from storymill.llm.tokenizing import ID_TYPE, Vocabulary
from storymill.llm.words import SPACE_PATTERN, WORD_PATTERN, extract_words
from storymill.sources.scratch import create_scratch_folder

STANDARD_MIX = MixConfig(repeating_weights(5, 2, 1), budget=1.0, max_epochs=3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def build_packing_vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary for sequence packing, with id 0 as the end-of-document token."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


def is_held_out(n_folds: int) -> Column:
    """Flag about one in ``n_folds`` documents as held out, using a CRC32 of the id that any engine can reproduce."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and duplicate group at a cosine similarity of at least 0.95."""
    return group_similar_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), min_cosine=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out(5))
    predictions_df = identify_languages(
        docs, train_language_models(docs.where(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_char", "rejected"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as word-level token ids, then read back each one's offset, length and checksum."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    token_files = TokenFiles.write(
        read_documents(spark, data_dir),
        create_scratch_folder(spark, "tokens").path,
        vocabulary,
    )

    @arrow_udf("long")
    def compute_checksum(tokens: pa.Array) -> pa.Array:
        ids = tokens.flatten().to_numpy().astype(ID_TYPE, copy=False)
        return pa.array(
            map(zlib.crc32, np.split(ids, np.cumsum(tokens.value_lengths())[:-1])),
            pa.int64(),
        )

    return token_files.documents().select(
        "doc_id", "start", "n_tokens", compute_checksum("tokens").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by a Jaccard similarity of at least 80% over four-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=4, min_percent=80),
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                                      '{WORD_PATTERN}') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 3], ' ')
                                    FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle)
           GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences that each match the corpus mix, and return each chunk's position."""
    chunks_df = pack_pieces(
        read_documents(spark, data_dir), build_packing_vocabulary(), length=1024
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and recurrent models, with 10% held out."""
    return score_documents(read_documents(spark, data_dir), is_held_out(10))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal counts and ``kept`` flag."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    removal_cols = ["lost_chars", *(f"n_{rule}_lines" for rule in quality.LINE_RULES)]
    cleaned_df = quality.clean_lines(read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", *metric_cols, *removal_cols, md5("clean_text").alias("clean_md5")
    )


DOCUMENT_QUALITY_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM texts),
twins AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM twins) GROUP BY doc_id),
judged AS (
    SELECT doc_id, number, line, regexp_extract_all(line, '{WORD_PATTERN}') AS words, CASE
        WHEN len(words) = 0 THEN NULL
        WHEN len(words) <= 30 AND regexp_matches(lower(line), '{"|".join(quality.BOILERPLATE_PHRASES)}')
            THEN 'boilerplate'
        WHEN len(words) <= 30 AND regexp_full_match(lower(line), '\PL*({"|".join(quality.MENU_CAPTIONS)})\PL*')
            OR 5 * len(regexp_extract_all(line, '{quality.MENU_SEPARATOR_PATTERN}')) > len(words) THEN 'navigation'
        WHEN NOT regexp_matches(line, $${quality.SENTENCE_END_PATTERN}({SPACE_PATTERN}+{WORD_PATTERN}){{0,3}}{SPACE_PATTERN}*\z$$)
            OR 2 * len(regexp_extract_all(line, '{quality.SYMBOL_PATTERN}|{quality.REPEATED_PUNCTUATION_PATTERN}')) > len(words)
            THEN 'punctuation' END AS rule
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line,
                 generate_subscripts(string_split(body, chr(10)), 1) AS number FROM texts)),
by_lines AS (
    SELECT doc_id, count(*) FILTER (len(words) > 0) - count(DISTINCT line) FILTER (len(words) > 0) AS n_dup_lines,
           coalesce(sum(length(array_to_string(words, ''))) FILTER (rule IS NOT NULL), 0)::BIGINT AS lost_chars,
           count(*) FILTER (rule = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (rule = 'navigation') AS n_navigation_lines,
           count(*) FILTER (rule = 'punctuation') AS n_punctuation_lines,
           md5(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (rule IS NULL), '')) AS clean_md5
    FROM judged GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '{SPACE_PATTERN}', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '{quality.SYMBOL_PATTERN}')) AS n_symbols, n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * lost_chars <= 30 * word_chars AS kept,
       lost_chars, n_boilerplate_lines, n_navigation_lines, n_punctuation_lines, clean_md5
FROM texts JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights cycling 5, 2, 1."""
    mix_df = mix_sources(read_documents(spark, data_dir), STANDARD_MIX)
    return mix_df.select("doc_id", "size", "source_size", "target", "taken")


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards, then read back each document's position and checksum."""
    sharded_df = assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), shards=8
    )
    text = coalesce("text", lit(""))
    return write_shards(
        sharded_df, (create_scratch_folder(spark, "shards") / "documents").path
    ).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated_df = remove_duplicate_spans(read_documents(spark, data_dir), window=13)
    digest = sha2(array_join(extract_words(col("text")), " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS passage
    FROM texts),
repeated AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS body
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(body, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""
