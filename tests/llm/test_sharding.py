"""Tests for sharding by balanced label propagation: balanced sizes, contiguous slots and few cross-shard links."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from spendcast.llm.queries import shard_documents
from spendcast.llm.sharding import (
    assign_shards,
    find_cross_shard_links,
    document_size,
    build_links_by_key,
    write_shards,
)
from spendcast.llm.tables import load_corpus
from spendcast.sources.tables import create_small_df
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    collect_sorted_dicts,
    with_conflicting_columns,
)


def get_shard_sizes(rows):
    """Return the size of each shard in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"] or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def make_sized_documents_df(spark, rows):
    return make_documents_df(spark, rows).withColumn("size", document_size())


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, sample):
    rows = collect_sorted_dicts(
        shard_documents(spark, sample).join(
            load_corpus(spark, sample), "doc_id", "full"
        )
    )
    shard_sizes = get_shard_sizes(rows)
    shards_by_text = defaultdict(list)
    for row in rows:
        assert (row["size"], row["text_crc32"]) == (
            len(row["text"].encode()) + 16,
            zlib.crc32(row["text"].encode()),
        )
        shards_by_text[row["text"]].append(row["shard"])
    mean_size = sum(shard_sizes.values()) / 40
    assert (
        set(shard_sizes) == set(range(40))
        and 0.9 * mean_size
        < min(shard_sizes.values())
        <= max(shard_sizes.values())
        < 1.1 * mean_size
    )
    colocated = [
        len(set(shards)) == 1 for shards in shards_by_text.values() if len(shards) > 1
    ]
    assert sum(colocated) >= 0.95 * len(colocated) > 0


def test_colocates_communities_when_all_shards_are_at_capacity(spark):
    rng = random.Random(1)
    pairs = [
        {"src": node, "dst": node - node % 20 + rng.randrange(20)}
        for node in range(1200)
        for _ in range(5)
    ]
    links_df = create_small_df(spark, pairs, "src long, dst long")
    sharded_df = assign_shards(
        spark.range(1200).selectExpr("id AS doc_id", "100 AS size"),
        links_df,
        shards=4,
        max_steps=6,
    )
    assert (
        max(get_shard_sizes(collect_sorted_dicts(sharded_df)).values())
        <= 30_000 * 1.01 + 100
    )
    # With random assignment, 75% of the links would cross shards.
    assert find_cross_shard_links(sharded_df, links_df).count() < 0.25 * len(pairs)


@pytest.mark.usefixtures("many_partitions", "no_broadcasts")
def test_splits_oversized_group_regardless_of_row_order(spark):
    docs_df = make_sized_documents_df(
        spark,
        [make_random_text(0, 20)] * 200
        + [make_random_text(seed, 20) for seed in range(1, 400)],
    )
    sharded_df, repartitioned_sharded_df = (
        assign_shards(
            df.select("doc_id", "size"),
            build_links_by_key(df, "text"),
            shards=8,
            max_steps=2,
        )
        for df in (docs_df, docs_df.repartition(5))
    )
    shard_sizes = get_shard_sizes(collect_sorted_dicts(sharded_df))
    assert max(shard_sizes.values()) < 1.04 * sum(shard_sizes.values()) / 8
    assert collect_sorted_tuples(sharded_df) == collect_sorted_tuples(
        repartitioned_sharded_df
    )


def test_oversized_groups_span_few_shards(spark):
    group_key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 9 = 1 THEN -2 ELSE id END AS key"
    )
    docs_df = spark.range(3600).selectExpr(
        "id AS doc_id", "100 AS size", group_key_expr
    )
    rows = collect_sorted_dicts(
        assign_shards(
            docs_df, build_links_by_key(docs_df, "key"), shards=18, max_steps=2
        )
    )
    assert max(get_shard_sizes(rows).values()) <= 20_000 * 1.01 + 100
    # The groups fill six and two shards, and each may share its first and last shard with other documents.
    assert len({row["shard"] for row in rows if row["key"] == -1}) <= 8
    assert len({row["shard"] for row in rows if row["key"] == -2}) <= 4


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    docs_df = make_sized_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            {"doc_id": 3, "text": "one"},
            {"doc_id": None, "text": "one"},
            "one",
        ],
    )
    docs_df = with_conflicting_columns(
        docs_df.replace(16, None, "size"), "shard", "slot", "tier", "pull"
    )
    dangling_links_df = create_small_df(
        spark, [{"src": 1, "dst": 99}, {"src": None, "dst": 1}], "src long, dst long"
    )
    sharded_df = assign_shards(
        docs_df,
        build_links_by_key(docs_df, "text").union(dangling_links_df),
        shards=3,
        max_steps=2,
    )
    assert set(get_shard_sizes(collect_sorted_dicts(sharded_df))) <= {0, 1, 2}
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(docs_df.drop("shard", "slot"))


def test_shards_are_written_in_slot_order(spark, out):
    docs_df = make_documents_df(spark, [make_random_text(seed, 5) for seed in range(6)])
    write_shards(
        docs_df,
        docs_df.selectExpr("doc_id", "doc_id % 2 AS shard", "2 - doc_id div 2 AS slot"),
        out,
    )
    assert [row.doc_id for row in spark.read.parquet(f"{out}/shard=1").collect()] == [
        5,
        3,
        1,
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_sized_documents_df(spark, [])
    assert (
        assign_shards(docs_df, build_links_by_key(docs_df, "text"), shards=3).count()
        == 0
    )
