import os
import subprocess
import sys
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from storymill.llm import queries
from storymill.llm.frames import materialize_to_storage
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
    split_words,
    with_conflicting_columns,
)

PASSAGE = generate_text("passage", 60)
FOREIGN, LETTERLESS, EXACT_COPY, NEAR_COPY, FIRST_QUOTE, SECOND_QUOTE, ONLY_QUOTE = (
    range(1000, 1007)
)


def make_corpus_rows():
    languages = ["aa", "bb"]
    sources = ["books", "news", "web"]
    clean_rows = [
        make_document(
            i, generate_text(i, 160, languages[i % 2]), languages[i % 2], sources[i % 3]
        )
        for i in range(120)
    ]
    return clean_rows + [
        make_document(FOREIGN, "Это совсем другой язык. " * 20, lang=None),
        make_document(LETTERLESS, "404 - 500"),
        make_document(EXACT_COPY, generate_text(0, 160)),
        make_document(NEAR_COPY, generate_text(2, 160) + " Kata nama."),
        make_document(FIRST_QUOTE, generate_text("first", 100) + "\n" + PASSAGE),
        make_document(SECOND_QUOTE, PASSAGE + "\n" + generate_text("second", 100)),
        make_document(ONLY_QUOTE, PASSAGE),
    ]


def run_stages(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_to_storage(stage(spark, docs, ""))
        yield docs


def test_each_stage_removes_only_expected_content(spark):
    rows_by_id = {row[0]: row for row in make_corpus_rows()}
    language_filtered, deduplicated, spans_removed, mixed, packed = (
        docs.collect() for docs in run_stages(spark, frame(spark, rows_by_id.values()))
    )
    del rows_by_id[FOREIGN], rows_by_id[LETTERLESS]
    assert sorted(language_filtered) == list(rows_by_id.values())
    del rows_by_id[EXACT_COPY], rows_by_id[NEAR_COPY]
    assert sorted(deduplicated) == list(rows_by_id.values())
    del rows_by_id[ONLY_QUOTE]
    rows_by_id[SECOND_QUOTE] = make_document(SECOND_QUOTE, generate_text("second", 100))
    assert sorted(spans_removed) == list(rows_by_id.values())

    words_by_source = Counter()
    for row in mixed:
        assert row.text in rows_by_id[row.doc_id][1] and row.n_chars == len(row.text)
        words_by_source[row.source] += len(split_words(row.text))
    total_words = sum(len(split_words(row.text)) for row in spans_removed)
    assert words_by_source == pytest.approx(
        {
            "books": total_words * 5 / 8,
            "news": total_words * 2 / 8,
            "web": total_words / 8,
        },
        rel=0.01,
    )
    packed_doc_ids = (
        doc_id
        for row in packed
        for doc_id, start in zip(row.doc_ids, row.starts)
        if start == 0
    )
    assert Counter(packed_doc_ids) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_extra_columns_with_at_most_one_python_eval(spark, name, rows):
    docs = with_conflicting_columns(frame(spark, rows))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("EvalPython")
        <= 1
    )
    result_rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and bool(result_rows) == bool(rows)
    assert all(
        row[column] == f"own {column}"
        for row in result_rows
        for column in docs.columns[5:]
    )


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    rows = [
        make_document(doc_id, text and text[:3000])
        for doc_id, (_, text, *_) in enumerate(EDGE_CASE_ROWS)
    ]
    frame(spark, rows).toPandas().to_parquet(data_dir / "documents.parquet")
    return data_dir


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "document_quality", "repeated_passages"]
)
def test_report_matches_reference_sql(spark, data_root, odd_folder, name):
    for data_dir in (data_root / "sf0.001", odd_folder):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
            )
            expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
            report_df = getattr(queries, name)(spark, str(data_dir))
            assert report_df.columns == expected.columns
            assert_same_rows(report_df.collect(), expected.fetchall())


def test_shard_report_matches_written_texts(spark, odd_folder):
    texts = [(text or "")[:3000].encode() for _, text, *_ in EDGE_CASE_ROWS]
    report_df = queries.shard_contents(spark, str(odd_folder)).select(
        "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(report_df.collect()) == expected


def test_job_runs_without_library_installed_on_executors(spark, data_root, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    environment["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    )
    command = [
        sys.executable,
        corpus_pipeline.__file__,
        data_root / "sf0.001",
        tmp_path / "sequences",
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
    assert (
        spark.read.parquet(str(tmp_path / "sequences")).where("n_tokens = 1024").count()
        > 100
    )
