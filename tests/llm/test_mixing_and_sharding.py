from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storymill.llm import queries
from storymill.llm.apportionment import allocate_capped_budget, apportion_sainte_lague
from storymill.llm.mixing import (
    MixPlan,
    MixConfig,
    mix_sources,
    build_mixed_documents,
    repeating_weights,
)
from storymill.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def test_excess_budget_of_capped_source_is_redistributed():
    assert allocate_capped_budget(1000, [5, 2, 1], [30, 600, 9000]) == [30, 600, 370]
    assert allocate_capped_budget(800, [5, 2, 1, 0], [9000, 0, 9000, 9000]) == [
        Fraction(2000, 3),
        0,
        Fraction(400, 3),
        0,
    ]


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 60)), min_size=1, max_size=6),
    st.integers(0, 120),
)
@settings(max_examples=200, deadline=None, database=None)
def test_apportionment_matches_sequential_seat_allocation(parties, seats):
    quotients = sorted(
        (-Fraction(votes, 2 * seats_held + 1), party)
        for party, (votes, cap) in enumerate(parties)
        for seats_held in range(cap if votes else 0)
    )
    expected_seats = Counter(party for _, party in quotients[:seats])
    assert apportion_sainte_lague(
        [votes for votes, _ in parties], seats, [cap for _, cap in parties]
    ) == [expected_seats[party] for party in range(len(parties))]


def unique_word_documents():
    """Build documents with globally unique words and skewed sources: one dominant, one medium and one tiny."""
    sources = ["big"] * 40 + ["mid"] * 9 + [None]
    return [
        make_document(
            i, " ".join(f"{i}.{n}" for n in range(i * 37 % 400)), source=sources[i % 50]
        )
        for i in range(1000)
    ]


def test_each_shard_gets_exactly_its_quota_of_blocks(spark):
    config = MixConfig({"big": 2, "mid": 2, None: 1}, shards=5)
    sizes = Counter()
    for _, text, _, source, _ in unique_word_documents():
        sizes[source] += len(text.split())
    plan = MixPlan.of(sizes, config)
    assert (
        plan.block_words > 1
        and plan.targets[2] == 3 * sizes[None]
        and np.ptp(plan.quotas.sum(axis=0)) <= 1
    )

    sampled_sizes = Counter()
    word_counts = {source: Counter() for source in sizes}
    for row in build_mixed_documents(
        mix_sources(frame(spark, unique_word_documents()), config)
    ).collect():
        sampled_sizes[row.source, row.shard] += len(row.text.split())
        word_counts[row.source].update(row.text.split())
    for source, quotas, target in zip(sizes, plan.quotas, plan.targets):
        assert [sampled_sizes[source, shard] for shard in range(5)] == (
            quotas * plan.block_words
        ).tolist()
        assert abs(word_counts[source].total() - target) <= plan.block_words
        assert max(word_counts[source].values()) == -(
            -word_counts[source].total() // sizes[source]
        )
        assert len(word_counts[source]) == min(
            sizes[source], word_counts[source].total()
        )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_draws(partitions, seed):
        mix_df = mix_sources(
            frame(spark, unique_word_documents(), partitions),
            MixConfig(repeating_weights(1, 2), seed=seed),
        )
        return sorted(mix_df.select("doc_id", "draws").collect())

    assert collect_draws(2, 0) == collect_draws(11, 0) != collect_draws(2, 1)


def test_mixing_handles_edge_case_rows(spark):
    mix_df = mix_sources(
        with_conflicting_columns(frame(spark, EDGE_CASE_ROWS)), queries.STANDARD_MIX
    )
    rows = mix_df.collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (i, len(split_words(t))) for i, t, *_ in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.taken <= 3 * row.size and row.rank == "own rank" for row in rows
    )
    assert all(row.taken == 3 * row.size for row in rows if row.source != "books")
    assert sum(
        len(split_words(row.text)) for row in build_mixed_documents(mix_df).collect()
    ) == sum(row.size for row in rows)


@pytest.mark.parametrize(
    "rows", [[], [make_document(1, None), make_document(2, " ", source=None)]]
)
def test_mixing_empty_corpus_samples_no_words(spark, rows):
    mix_df = mix_sources(frame(spark, rows), queries.STANDARD_MIX)
    assert mix_df.select("size", "source_size", "target", "taken").collect() == [
        (0, 0, 0.0, 0)
    ] * len(rows)


def test_mix_report_meets_each_source_target(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        queries.source_mix(spark, data_dir)
        .join(queries.read_documents(spark, data_dir), "doc_id")
        .toPandas()
    )
    sources = rows.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        sources["size"] == sources.source_size
    ).all() and sources.target.sum() == pytest.approx(rows["size"].sum())
    assert ((sources.taken / sources.target - 1).abs() < 0.01).all()
    target_per_weight = (sources.target / np.resize([5, 2, 1], len(sources)))[
        sources.target < 3 * sources.source_size
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=3)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.inverse(positions).tolist()
        == list(range(size))
    )


def test_permutation_shuffles_and_supports_random_access_on_large_tables():
    positions = Permutation(10_000).forward(np.arange(10_000))
    assert (
        abs(np.corrcoef(positions, np.arange(10_000))[0, 1])
        < 0.05
        > abs(np.corrcoef(positions[1:], positions[:-1])[0, 1])
    )
    assert (
        positions == Permutation(10_000, seed=1).forward(np.arange(10_000))
    ).sum() < 10
    large_permutation = Permutation(10**15)
    assert large_permutation.inverse(
        large_permutation.forward([0, 10**15 - 1])
    ).tolist() == [0, 10**15 - 1]
    with pytest.raises(ValueError):
        large_permutation.forward([10**15])


@pytest.mark.parametrize("partitions", [1, 9])
def test_inverse_permutation_maps_slots_to_documents(spark, tmp_path, partitions):
    docs_df = frame(
        spark,
        [make_document(i * i, generate_text(i, 3)) for i in range(503)],
        partitions,
    )
    write_shards(assign_shards(docs_df, shards=4, seed=9), str(tmp_path / "shards"))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        stored_ids = [
            doc_id
            for path in files
            for doc_id in pq.ParquetFile(path).read()["doc_id"].to_pylist()
        ]
        assert (
            stored_ids
            == (
                Permutation(503, seed=9).inverse(np.arange(shard, 503, 4)) ** 2
            ).tolist()
        )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_every_row_gets_a_unique_slot(spark, tmp_path, rows):
    stored_rows = write_shards(
        assign_shards(with_conflicting_columns(frame(spark, rows))),
        str(tmp_path / "shards"),
    ).collect()
    assert sorted(row.slot * 8 + row.shard for row in stored_rows) == list(
        range(len(rows))
    )
    assert Counter(row[:5] for row in stored_rows) == Counter(rows) and all(
        row.serial == "own serial" for row in stored_rows
    )
