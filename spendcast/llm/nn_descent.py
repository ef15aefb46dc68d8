"""Near-duplicate embedding detection with NN-descent (Dong et al., 2011), an approximate nearest neighbour search."""

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.errors import CheckFailedError
from spendcast.functions.draws import SEED, shuffle_key
from spendcast.llm.components import symmetrize_edges, with_components
from spendcast.llm.cosines import (
    make_brute_force_counter,
    leaves_of,
    local_join,
    normalize_vectors,
)
from spendcast.llm.crowds import count_group_links
from spendcast.llm.groups import (
    TILE_PAIR_KEYS,
    repartition_by_cell,
    pair_tiles,
    assign_tile,
)
from spendcast.operators.skew import broadcast_if_small, join_lookup
from spendcast.session import checkpoint

# Sentinel cutoffs for the `bar` column: the first accepts every cosine similarity, the second rejects all.
_NO_BAR, _CLOSED = -2.0, 2.0
_CANDIDATE_SCHEMA = "src long, dst long, cosine double, links long, spans boolean"
# Number of random vectors sampled to estimate the centroid that the trees' hyperplanes pass through.
_CENTROID_SAMPLE_SIZE = 1000


@dataclass(frozen=True)
class NNDescentSettings:
    """List capacity starts at `neighbours` and doubles up to `max_neighbours`. `tile_rows` is a soft limit per tile."""

    threshold: float = 0.95
    neighbours: int = 8
    max_neighbours: int = 64
    trees: int = 12
    leaf_rows: int = 256
    tile_rows: int = 1024
    max_steps: int = 10
    audit_vectors: int = 1000
    min_recall: float = 0.95
    max_audits: int = 4
    seed: int = SEED
    audit_share: float = 0.01
    audit_block_rows: int = 4096


def find_embedding_duplicates(
    vectors: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Return `n_links`, `component_id` (the smallest reachable id), `kept` and overall `audited_recall` per `vec_id`.

    Two `embedding` values are linked if their double-precision cosine similarity is at least the threshold. Identical
    vectors are deduplicated. Neighbour lists are initialized from the leaves of random projection trees, then refined
    by joining neighbours of neighbours until an iteration finds no new link. A list filled with links doubles in
    capacity. If a vector saturates the maximum capacity, `count_group_links` counts the links in its whole component
    exactly, so no count is capped. Every pair in a leaf or neighbourhood of any size is either compared or covered by
    that exact count.

    The recall audit compares random probes with all rows by brute force, using about `audit_vectors` plus `audit_share`
    of the distinct vectors. Mean recall is computed separately for saturated vectors, other vectors in their
    components, and all remaining vectors, and the minimum is used. While it is below `min_recall`, the search continues
    with twice as many trees, raising `CheckFailedError` after `max_audits` attempts. If no probe has a link, recall is
    null unless every vector was a probe.

    Vectors that are null, empty, zero or contain a null or non-finite element have no links, and vectors of different
    lengths are never linked. Rows are deduplicated by id, keeping the greatest vector, and rows with a null id are
    dropped. Ties go to the smaller id, other columns are ignored, and empty input gives empty output.
    """
    hashed_vectors = checkpoint(_add_vector_digests(vectors))
    by_digest = hashed_vectors.filter(F.col("digest").isNotNull()).groupBy("digest")
    deduplicated = by_digest.agg(
        F.min("vec_id").alias("id"),
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
    )
    points = checkpoint(deduplicated)
    if points.isEmpty():
        results = points.selectExpr("digest", "0L AS n_links", "id AS component_id")
        recall = 1.0
    else:
        results, recall = _NNDescentSearch(points, settings).run()

    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(
        hashed_vectors.drop("vector"), results, "digest", "vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _add_vector_digests(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and add a 128-bit `digest` of each vector, or null if the vector cannot be linked."""
    with_ids = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull()
    )
    deduplicated = with_ids.groupBy("vec_id").agg(F.max("embedding").alias("vector"))
    is_valid = F.forall("vector", lambda value: F.abs(value) < math.inf) & F.exists(
        "vector", lambda value: value != 0
    )
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), "vector")) for salt in range(2))
    )
    return deduplicated.withColumn("digest", F.when(is_valid, digest))


class _NNDescentSearch:
    """A single NN-descent search over distinct vectors.

    The graph has one `src` to `dst` edge per neighbour list entry, with its rank in `place`, plus edges with a null
    `place` that span the connected components. A vector is saturated (`is_crowded`) once it has at least
    `max_neighbours` links.
    """

    def __init__(self, points: DataFrame, settings: NNDescentSettings):
        self.points = points
        self.settings = settings
        self.vectors = points.select("id", "vector")
        self.count, self.width = points.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        self.depth = max(0, math.ceil(math.log2(self.count / settings.leaf_rows)))
        self.probes = min(
            self.count,
            settings.audit_vectors + math.ceil(settings.audit_share * self.count),
        )
        self.draw = shuffle_key("audit", settings.seed, "id")
        sample = self.vectors.orderBy(self.draw).limit(_CENTROID_SAMPLE_SIZE).toArrow()
        self.centre = normalize_vectors(
            sample["vector"].combine_chunks(), self.width
        ).mean(axis=0)
        self.is_link = F.col("cosine") >= settings.threshold
        self.is_crowded = F.col("links") >= settings.max_neighbours
        self.in_calm_list = F.col("place").isNotNull() & ~self.is_crowded

    def run(self) -> tuple[DataFrame, float | None]:
        """Return `n_links` and `component_id` per `digest`, and the audited recall."""
        ground_truth = self._true_links()
        graph, trees = None, range(self.settings.trees)
        for _ in range(self.settings.max_audits):
            # Together, the trees propose twice each list's capacity in candidates, in addition to all links they find.
            extra_candidates = math.ceil(2 * self.settings.neighbours / len(trees))
            graph = self._descend(
                self._joined(graph, extra_candidates, self._leaf_members(trees))
            )
            results = checkpoint(self._threshold_links(graph))
            recall = self._recall(results, ground_truth)
            if recall is None or recall >= self.settings.min_recall:
                return (
                    results.selectExpr(
                        "digest", "n_links + copies - 1 AS n_links", "component_id"
                    ),
                    recall,
                )
            trees = range(trees.stop, 2 * trees.stop)
        raise CheckFailedError(
            f"the neighbour search found {recall:.1%} of the audited links with {trees.start} trees"
        )

    def _true_links(self) -> DataFrame:
        """Count `true_links` for probes that have any, collecting and comparing them with all rows block by block."""
        bucket = F.pmod(self.draw, F.lit(self.count))
        block_size = self.settings.audit_block_rows
        blocks = []
        for start in range(0, max(self.probes, 1), block_size):
            probes = self.vectors.filter(
                bucket.between(start, min(start + block_size, self.probes) - 1)
            ).toArrow()
            counter = make_brute_force_counter(
                probes, self.width, self.settings.threshold
            )
            counts = self.points.mapInArrow(counter, "id long, n_links long")
            blocks.append(
                checkpoint(
                    counts.groupBy("id").agg(F.sum("n_links").alias("true_links"))
                )
            )
        return broadcast_if_small(reduce(lambda acc, block: acc.union(block), blocks))

    def _recall(self, results: DataFrame, ground_truth: DataFrame) -> float | None:
        """Return the lowest mean recall across probe strata, so exactly counted vectors don't mask misses elsewhere."""
        saturated_components = (
            results.filter("open")
            .selectExpr("component_id", "true AS has_crowd")
            .distinct()
        )
        probes = results.join(ground_truth, "id").join(
            saturated_components, "component_id", "left"
        )
        strata = probes.groupBy("open", "has_crowd").agg(
            F.avg(F.col("n_links") / F.col("true_links")).alias("recall")
        )
        recall = strata.agg(F.min("recall")).first()[0]
        return 1.0 if recall is None and self.probes == self.count else recall

    def _leaf_members(self, trees: range) -> DataFrame:
        schema = self.vectors.withColumn(
            "leaves", F.lit(None).cast("array<long>")
        ).schema
        with_leaves = self.vectors.mapInArrow(
            partial(leaves_of, self.centre, trees, self.depth, self.settings.seed),
            schema,
        )
        leaves = checkpoint(with_leaves).select(
            "id", "vector", F.posexplode("leaves").alias("tree", "leaf")
        )
        group = F.xxhash64(F.size("vector"), "tree", "leaf")
        return leaves.withColumns(
            {"group": group, "fresh": F.lit(True), "bar": F.lit(_NO_BAR)}
        ).drop("tree", "leaf")

    def _descend(self, graph: DataFrame) -> DataFrame:
        link_count = self._listed_links(graph)
        for _ in range(self.settings.max_steps):
            graph = self._joined(
                graph, self.settings.neighbours, *self._neighbourhoods(graph)
            )
            previous_count = link_count
            link_count = self._listed_links(graph)
            if link_count == previous_count:
                break
        return graph

    def _listed_links(self, graph: DataFrame) -> int:
        capped_links = F.least("links", F.lit(self.settings.max_neighbours))
        return (
            graph.filter(F.col("place") == 1).agg(F.sum(capped_links)).first()[0] or 0
        )

    def _neighbourhoods(self, graph: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each vector's forward and reverse neighbours, both with and without their vectors joined in."""
        edges = symmetrize_edges(
            graph.filter(self.in_calm_list).select("src", "dst", "fresh")
        )
        by_neighbour = edges.groupBy(
            F.col("src").alias("group"), F.col("dst").alias("id")
        )
        members = checkpoint(by_neighbour.agg(F.max("fresh").alias("fresh")))
        cutoffs = graph.filter(F.col("place") == 1).select(
            F.col("src").alias("id"), "bar"
        )
        return (
            join_lookup(
                members, self.vectors.join(cutoffs, "id"), "id", "group", "inner"
            ),
            members,
        )

    def _joined(
        self,
        graph: DataFrame | None,
        extra_candidates: int,
        members: DataFrame,
        member_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Compare the members of each `group` and return the updated graph, with only new edges marked `fresh`.

        Large groups are split into tiles, with group sizes taken from `member_ids` if given. Pairs within a tile are
        compared first, which identifies saturated vectors, followed by pairs across tiles.
        """
        n_tiles = F.ceil(F.count("*") / self.settings.tile_rows).alias("tiles")
        large_groups = broadcast_if_small(
            (member_ids or members)
            .groupBy("group")
            .agg(n_tiles)
            .filter(F.col("tiles") > 1)
        )
        tile_columns = dict.fromkeys(
            ("tile", "low_tile", "high_tile"),
            assign_tile(F.coalesce("tiles", F.lit(1))),
        )
        within_tiles = members.join(large_groups, "group", "left").withColumns(
            tile_columns
        )
        existing_edges = (
            None if graph is None else graph.withColumn("fresh", F.lit(False))
        )
        graph = self._merged(
            existing_edges, self._proposals(extra_candidates, within_tiles)
        )
        if large_groups.isEmpty():
            return graph
        across_tiles = self._across_tiles(
            graph, members.join(large_groups, "group", "left_semi")
        )
        return self._merged(graph, self._proposals(extra_candidates, across_tiles))

    def _across_tiles(self, graph: DataFrame, members: DataFrame) -> DataFrame:
        """Build tile pairs covering all member pairs of a `group`, except pairs within its largest `crowd`.

        A `crowd` is the set of saturated vectors in one component. They are already connected, and their links are
        counted exactly.
        """
        saturated = with_components(
            self._crowded(graph), graph.filter("spans")
        ).selectExpr("id", "component_id AS crowd")
        labelled = checkpoint(members.join(broadcast_if_small(saturated), "id", "left"))
        member_counts = labelled.groupBy("group", "crowd").agg(
            F.count("*").alias("rows"), F.count("crowd").alias("crowded")
        )
        tile_plans = member_counts.groupBy("group").agg(
            F.max_by("crowd", F.struct("crowded", "crowd")).alias("largest"),
            F.ceil((F.sum("rows") - F.max("crowded")) / self.settings.tile_rows).alias(
                "open_tiles"
            ),
            F.ceil(F.max("crowded") / self.settings.tile_rows).alias("closed_tiles"),
        )
        planned = labelled.join(
            broadcast_if_small(tile_plans.filter(F.col("open_tiles") > 0)), "group"
        )
        is_unsaturated = F.col("crowd").isNull()
        cutoff = F.when(is_unsaturated, F.col("bar")).otherwise(_CLOSED)
        return pair_tiles(
            planned.withColumns(
                {
                    "open": is_unsaturated | (F.col("crowd") != F.col("largest")),
                    "bar": cutoff,
                }
            )
        )

    def _proposals(self, extra_candidates: int, cells: DataFrame) -> DataFrame:
        compare = partial(
            local_join,
            self.width,
            self.settings.threshold,
            extra_candidates,
            self.settings.max_neighbours,
        )
        partitioned = repartition_by_cell(
            cells.select(*TILE_PAIR_KEYS, "tile", "id", "vector", "fresh", "bar"),
            *TILE_PAIR_KEYS,
        )
        return partitioned.mapInArrow(compare, _CANDIDATE_SCHEMA)

    def _crowded(self, graph: DataFrame) -> DataFrame:
        return graph.filter(self.is_crowded & (F.col("place") == 1)).selectExpr(
            "src AS id"
        )

    def _merged(self, graph: DataFrame | None, candidates: DataFrame) -> DataFrame:
        """Merge in candidates and keep the nearest neighbours, doubling a list's capacity while links alone fill it.

        A saturated list keeps only its first entry, which holds the link count. Each task truncates the lists to the
        maximum capacity before the shuffle, so a vector with very many neighbours does not overload a task.
        """
        min_capacity = self.settings.neighbours
        max_capacity = self.settings.max_neighbours
        edges = candidates.withColumn("fresh", F.lit(True))
        if graph is not None:
            edges = edges.union(graph.select(*edges.columns))
        aggregations = [
            F.max("cosine").alias("cosine"),
            F.max("links").alias("links"),
            F.min("fresh").alias("fresh"),
        ]
        unique_edges = edges.groupBy("src", "dst", "spans").agg(*aggregations)

        # Each spanning edge gets its own window partition, so it is never truncated.
        unique_edges = unique_edges.withColumn(
            "span_end", F.when(F.col("spans"), F.col("dst"))
        )
        rank_window = Window.partitionBy("src", "span_end").orderBy(
            F.desc("cosine"), "dst"
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = unique_edges.withColumn(
            "place", F.row_number().over(rank_window)
        ).filter(F.col("place") <= max_capacity)
        link_count = F.greatest(
            F.count_if(self.is_link).over(full_window), F.max("links").over(full_window)
        )

        sizes = [
            min_capacity << doublings
            for doublings in range((max_capacity // min_capacity).bit_length())
        ]
        capacity_options = [F.when(F.col("links") < size, size) for size in sizes]
        capacity = F.least(
            F.lit(max_capacity), F.when(self.is_crowded, 1), *capacity_options
        )
        cutoff = (
            F.when(self.is_crowded, _CLOSED)
            .when(F.col("place") == capacity, F.col("cosine"))
            .otherwise(_NO_BAR)
        )
        nearest = ranked.withColumn("links", link_count).filter(
            F.col("place") <= capacity
        )
        with_cutoff = nearest.withColumn("bar", F.max(cutoff).over(full_window)).drop(
            "span_end"
        )
        return checkpoint(
            with_cutoff.withColumn("place", F.when(~F.col("spans"), F.col("place")))
        )

    def _threshold_links(self, graph: DataFrame) -> DataFrame:
        """Return each vector's component and its number of links to non-identical vectors.

        Counts come from the neighbour lists, except that links involving saturated vectors are counted exactly.
        """
        saturated = self._crowded(graph).withColumn("open", F.lit(True))
        flagged = (
            self.points.drop("vector")
            .join(saturated, "id", "left")
            .fillna({"open": False})
        )
        nodes = checkpoint(with_components(flagged, graph.filter("spans")))

        unsaturated = nodes.filter(~F.col("open")).selectExpr(
            "id AS dst", "copies AS n_links"
        )
        unsaturated_edges = (
            graph.filter(self.is_link & self.in_calm_list)
            .select("src", "dst")
            .join(unsaturated, "dst", "left_semi")
        )
        counts = (
            symmetrize_edges(unsaturated_edges)
            .distinct()
            .join(unsaturated, "dst")
            .selectExpr("src AS id", "n_links")
        )
        if not saturated.isEmpty():
            members = nodes.selectExpr("component_id AS group", "id", "copies", "open")
            settings = self.settings
            counts = counts.union(
                count_group_links(
                    members,
                    self.vectors,
                    self.width,
                    settings.threshold,
                    settings.tile_rows,
                )
            )
        totals = counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        return nodes.join(totals, "id", "left").fillna({"n_links": 0})
