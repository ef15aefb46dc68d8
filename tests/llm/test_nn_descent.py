"""Tests for near-duplicate embedding detection, checked against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from spendcast.errors import CheckFailedError
from spendcast.llm.nn_descent import NNDescentSettings, find_embedding_duplicates
from spendcast.sources.tables import create_small_df
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns

EMBEDDING_DIM = 32


def make_embeddings_df(spark, pairs):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    return create_small_df(spark, rows, "vec_id long, embedding array<float>")


def make_clustered_vectors(seed, *cluster_specs):
    """Generate shuffled vectors from (size, typical intra-cluster cosine similarity) cluster specs."""
    rng, clusters = np.random.default_rng(seed), []
    for size, cosine in cluster_specs:
        centre = rng.normal(size=EMBEDDING_DIM)
        noise = rng.normal(size=(size, EMBEDDING_DIM)) * math.sqrt(
            (1 / cosine - 1) / EMBEDDING_DIM
        )
        clusters.append(centre / np.linalg.norm(centre) + noise)
    return rng.permutation(np.vstack(clusters)).astype(np.float32)


def make_vectors_at_angle(centre, degrees, size, seed):
    """Generate unit vectors at a fixed angle from the unit vector `centre`. The same seed gives the same directions."""
    orthogonal = np.random.default_rng(seed).normal(size=(size, EMBEDDING_DIM))
    orthogonal -= np.outer(orthogonal @ centre, centre)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return (
        math.cos(math.radians(degrees)) * centre
        + math.sin(math.radians(degrees)) * orthogonal
    )


def brute_force_duplicates(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = brute_force.find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(count), components[vec_id], components[vec_id] == vec_id)
        for vec_id, count in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.usefixtures("many_partitions", "no_broadcasts")
def test_matches_brute_force_for_pairs_full_neighbour_lists_dense_clusters_and_exact_duplicates(
    spark,
):
    vectors = make_clustered_vectors(
        1,
        *[(1, 1)] * 200,
        *[(2, 0.96)] * 40,
        (12, 0.99),
        (25, 0.95),
        (250, 0.97),
        (100, 1)
    )
    vectors = np.vstack([vectors, vectors[:50]])
    settings = NNDescentSettings(
        neighbours=4, max_neighbours=32, leaf_rows=64, tile_rows=96
    )
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), settings
    )
    assert collect_sorted_tuples(
        result_df.drop("audited_recall")
    ) == brute_force_duplicates(vectors)
    assert result_df.first().audited_recall == 1


def test_counts_all_hub_links_when_spokes_rarely_link_to_each_other(spark):
    noise = np.random.default_rng(4).normal(size=(400, EMBEDDING_DIM - 1))
    spokes = np.c_[
        np.ones(400), 0.29 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    ]
    vectors = np.vstack(
        [spokes, np.eye(1, EMBEDDING_DIM), make_clustered_vectors(5, *[(1, 1)] * 800)]
    ).astype(np.float32)
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        NNDescentSettings(tile_rows=256),
    )
    assert collect_sorted_tuples(
        result_df.drop("audited_recall")
    ) == brute_force_duplicates(vectors)


def test_finds_single_links_into_multi_tile_cluster_from_outliers_and_another_cluster(
    spark,
):
    centre = np.eye(EMBEDDING_DIM)[0]
    cluster = make_vectors_at_angle(centre, 6, 600, seed=6)
    outliers = make_vectors_at_angle(centre, 24, 12, seed=6)
    assert ((outliers @ cluster.T >= 0.95).sum(axis=1) == 1).all()
    # The first outlier belongs to a second dense cluster and is the only bridge between the two clusters.
    second_cluster = make_vectors_at_angle(
        make_vectors_at_angle(centre, 30, 1, seed=6)[0], 6, 300, seed=7
    )
    assert (second_cluster @ cluster.T < 0.95).all()
    vectors = np.vstack(
        [cluster, outliers, second_cluster, make_clustered_vectors(8, *[(2, 0.98)] * 5)]
    ).astype(np.float32)
    settings = NNDescentSettings(
        max_neighbours=16, trees=2, leaf_rows=1024, tile_rows=64
    )
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())), settings
    )
    assert collect_sorted_tuples(
        result_df.drop("audited_recall")
    ) == brute_force_duplicates(vectors)


def test_links_missed_by_trees_fail_audit_and_are_recovered_by_nn_descent(spark):
    vectors = make_clustered_vectors(2, *[(12, 0.98)] * 30)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    low_recall_params = {"trees": 3, "leaf_rows": 8, "max_audits": 1}
    with pytest.raises(CheckFailedError, match="audited links"):
        find_embedding_duplicates(
            embeddings_df,
            NNDescentSettings(max_steps=0, min_recall=0.99, **low_recall_params),
        )
    result_df = find_embedding_duplicates(
        embeddings_df, NNDescentSettings(min_recall=0.99, **low_recall_params)
    )
    assert collect_sorted_tuples(
        result_df.drop("audited_recall")
    ) == brute_force_duplicates(vectors)


def test_failed_audit_retries_with_more_trees(spark):
    vectors = make_clustered_vectors(3, *[(2, 0.97)] * 100)
    settings = NNDescentSettings(trees=2, leaf_rows=8, max_steps=0)
    actual = collect_sorted_tuples(
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist())), settings
        )
    )
    recall = sum(row[1] for row in actual) / sum(
        row[1] for row in brute_force_duplicates(vectors)
    )
    assert recall >= 0.95 and actual[0][-1] == pytest.approx(recall)


def test_exactly_counted_dense_cluster_does_not_mask_missed_pairs_in_audit(spark):
    embeddings_df = make_embeddings_df(
        spark,
        enumerate(
            make_clustered_vectors(
                9, (600, 0.99999), *[(2, 0.97)] * 15, *[(1, 1)] * 300
            ).tolist()
        ),
    )
    with pytest.raises(CheckFailedError, match="audited links"):
        find_embedding_duplicates(
            embeddings_df,
            NNDescentSettings(trees=1, leaf_rows=1, max_steps=0, max_audits=1),
        )


def test_audit_sample_scales_with_table_and_recall_is_null_without_linked_probes(spark):
    low_recall_params = {
        "trees": 1,
        "leaf_rows": 8,
        "max_steps": 0,
        "max_audits": 1,
        "audit_vectors": 1,
    }
    rare_duplicates_df = make_embeddings_df(
        spark,
        enumerate(
            make_clustered_vectors(10, *[(2, 0.97)] * 300, *[(1, 1)] * 4400).tolist()
        ),
    )
    with pytest.raises(CheckFailedError, match="audited links"):
        find_embedding_duplicates(
            rare_duplicates_df, NNDescentSettings(**low_recall_params)
        )
    no_duplicates_df = make_embeddings_df(
        spark, enumerate(make_clustered_vectors(11, *[(1, 1)] * 100).tolist())
    )
    assert (
        find_embedding_duplicates(
            no_duplicates_df, NNDescentSettings(**low_recall_params)
        )
        .first()
        .audited_recall
        is None
    )


def test_audit_blocks_contain_each_probe_exactly_once(spark):
    vectors = make_clustered_vectors(12, *[(2, 0.97)] * 6)
    settings = NNDescentSettings(
        trees=1, leaf_rows=1, max_steps=0, min_recall=0, audit_block_rows=1
    )
    actual = collect_sorted_tuples(
        find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist())), settings
        )
    )
    assert actual[0][-1] == pytest.approx(
        sum(row[1] for row in actual)
        / sum(row[1] for row in brute_force_duplicates(vectors))
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3, 4]),
        (20, [3, 4]),
        (21, [3e37, 4e37]),
        (22, [3, 4, 0]),
        (None, [3, 4]),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(make_embeddings_df(spark, rows), "vector", "kept")
    ).drop("audited_recall")
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    assert collect_sorted_tuples(result_df) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_handles_empty_or_single_row_input(spark, rows):
    assert collect_sorted_tuples(
        find_embedding_duplicates(make_embeddings_df(spark, rows))
    ) == [(1, 0, 1, True, 1.0)] * len(rows)
