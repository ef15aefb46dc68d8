"""Tests for ring-pruned link counting in dense clusters, checked against all-pairs cosine similarity."""

import numpy as np
import pytest

from spendcast.llm.crowds import count_group_links, prune_by_rings
from spendcast.sources.tables import create_small_df
from tests.compare import collect_sorted_tuples

MEMBER_SCHEMA = "group long, id long, copies long, open boolean, vector array<double>"


@pytest.mark.parametrize("threshold", [0.95, 0.5])
def test_link_counts_are_exact_when_triangle_inequality_is_tight(spark, threshold):
    rng = np.random.default_rng(1)
    angles = np.r_[rng.normal(0, 0.1, 300), rng.uniform(-np.pi, np.pi, 200)]
    unit_vectors = np.c_[np.cos(angles), np.sin(angles)]
    groups = rng.integers(0, 3, 500)
    copies = rng.integers(1, 4, 500)
    is_open = (rng.random(500) < 0.7) & (groups < 2)
    rows = zip(
        groups.tolist(),
        range(500),
        copies.tolist(),
        is_open.tolist(),
        unit_vectors.tolist(),
        strict=True,
    )
    col_names = ("group", "id", "copies", "open", "vector")
    members_df = create_small_df(
        spark, [dict(zip(col_names, row, strict=True)) for row in rows], MEMBER_SCHEMA
    )

    result_df = count_group_links(
        members_df.drop("vector"),
        members_df.select("id", "vector"),
        2,
        threshold,
        tile_rows=8,
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (groups[:, None] == groups)
        & (is_open[:, None] | is_open)
    )
    np.fill_diagonal(adjacency, False)
    expected = [
        (member_id, count)
        for member_id, count in enumerate((adjacency @ copies).tolist())
        if count
    ]
    assert (
        collect_sorted_tuples(
            result_df.filter("n_links > 0").groupBy("id").sum("n_links")
        )
        == expected
    )


def test_pruning_skips_all_comparisons_for_tight_cluster_and_distant_members(spark):
    in_cluster = "id < 50000"
    columns = [
        "0L AS group",
        "id",
        "2L AS copies",
        f"{in_cluster} AS open",
        "array(1D) AS vector",
    ]
    members_df = spark.range(51_000).selectExpr(
        *columns, f"IF({in_cluster}, 3e-6 * id, 1D) AS angle"
    )
    guaranteed_links_df, cells_df = prune_by_rings(members_df, 0.95, tile_rows=100)
    assert cells_df.isEmpty()
    assert collect_sorted_tuples(guaranteed_links_df.groupBy("n_links").count()) == [
        (0, 1000),
        (99_998, 50_000),
    ]
