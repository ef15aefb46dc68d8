"""Tests for MinHash near-duplicate detection and connected components, checked against brute-force results."""

import random

import pytest

from spendcast.llm import sql
from spendcast.llm.components import connected_components
from spendcast.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from spendcast.llm.queries import deduplicate_documents
from spendcast.operators import skew
from spendcast.sources.tables import create_small_df
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
    run_sql,
    with_conflicting_columns,
)


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 160)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    rows = [{"src": src, "dst": dst} for src, dst in [*edges, (None, 300)]]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(create_small_df(spark, rows, "src long, dst long"))
    assert collect_sorted_tuples(result_df) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_sample_corpus_matches_reference_sql(spark, sample):
    expected = run_sql(sample, "documents", sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_rows(deduplicate_documents(spark, sample).toArrow(), expected)


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    at_threshold = make_random_text(1, 104).split()
    below_threshold = make_random_text(2, 104).split()
    long_text = make_random_text(3, 60_000)
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    texts += [
        "A  b\tC",
        "a b c",
        "a b",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 1, 50),
        long_text[:200_000] + make_random_text(4, 30_000),
    ]
    texts += EDGE_CASE_TEXTS * 2
    actual = collect_sorted_tuples(
        find_near_duplicates(
            with_conflicting_columns(
                make_documents_df(spark, texts), "kept", "component_id", "signature"
            )
        )
    )
    assert actual == brute_force.near_duplicates(dict(enumerate(texts)))
    assert [row[2] for row in actual[:12]] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 9, 11]


@pytest.mark.usefixtures("many_partitions", "no_broadcasts")
def test_tiling_skewed_groups_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    texts = [make_random_text(1)] * 120 + [
        replace_random_words(make_random_text(2, 200), seed) for seed in range(60)
    ]
    texts += [replace_random_words(make_random_text(3), seed, 2) for seed in range(80)]
    texts += [
        f"{make_random_text(4, 60)} {make_random_text(seed, 6 + seed % 20)}"
        for seed in range(100, 180)
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), MinHashSettings(tile_bytes=8000)
    )
    assert collect_sorted_tuples(result_df) == brute_force.near_duplicates(
        dict(enumerate(texts))
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (5, make_random_text(1)),
        (5, make_random_text(1)),
        (6, make_random_text(1)),
        (6, make_random_text(1)),
        (None, make_random_text(2)),
        (7, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        ),
        "kept_rows",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (5, make_random_text(1)),
        (7, None),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
