"""Mix sources to target weights by allocating a token budget over a hierarchy of domains, languages and sources.

Only DataFrame operations are used. Neither the hierarchy nor a leaf has to fit in one task, and neither is collected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.columns import array_literal
from spendcast.functions.draws import SEED, shuffle_key
from spendcast.operators.ranking import with_running_totals
from spendcast.operators.skew import broadcast_if_small
from spendcast.session import checkpoint

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"

_ROOT = "corpus"


@dataclass(frozen=True)
class MixSettings:
    """Data mixture settings. Weights are relative among siblings and default to 1. A weight of 0 excludes a branch.

    The total budget is `tokens` if set, otherwise `corpus_share` times the corpus token count. No document is used
    more than `max_epochs` times. Sources missing from `domain_of_source` belong to `OTHER_DOMAIN`.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = SEED


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace, as an approximation of the token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame, settings: MixSettings, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch: `doc_id`, the `LEVELS`, `epoch`, `n_tokens` and `tokens_taken`.

    Each leaf's budget is filled with full epochs, numbered from 0, then a partial epoch in seeded order. The document
    that overruns the budget has fewer `tokens_taken` than `n_tokens`, so every budget is met exactly.
    `token_count` is the expression for a document's token count, and defaults to `word_count`.

    Documents without tokens (including null and empty texts) and rows with a null id are never sampled. A null language
    or source is treated as an empty string. Rows are deduplicated by id, keeping the leaf that sorts first.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    doc_tokens = checkpoint(_count_document_tokens(docs, settings, token_count))
    budgets = _allocate_leaf_budgets(doc_tokens, settings).filter(F.col("budget") > 0)
    epochs = budgets.selectExpr(
        *LEVELS,
        "int(budget div available) AS whole_epochs",
        "budget % available AS rest"
    )
    eligible_docs = doc_tokens.join(broadcast_if_small(epochs), list(LEVELS))

    order = [
        shuffle_key("epoch order", settings.seed, "whole_epochs", "doc_id"),
        "doc_id",
    ]
    cumulative = with_running_totals(eligible_docs, LEVELS, order, line="n_tokens")
    remaining = F.col("rest") - (F.col("line_through") - F.col("n_tokens"))
    n_epochs = F.col("whole_epochs") + (remaining > 0).cast("int")
    sampled = cumulative.filter(n_epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1))
    )
    tokens_taken = F.when(
        F.col("epoch") < F.col("whole_epochs"), F.col("n_tokens")
    ).otherwise(F.least(remaining, "n_tokens"))
    return sampled.select(
        "doc_id", *LEVELS, "epoch", "n_tokens", tokens_taken.alias("tokens_taken")
    )


def get_mixed_documents(
    docs: DataFrame, settings: MixSettings, token_count: Column | None = None
) -> DataFrame:
    """Return the rows sampled by `mix_sources`, untruncated and once per epoch, with `epoch` added or replaced."""
    sampled = mix_sources(docs, settings, token_count).select("doc_id", "epoch")
    return docs.drop("epoch").join(broadcast_if_small(sampled), "doc_id")


def compute_leaf_budgets(
    docs: DataFrame, settings: MixSettings, token_count: Column | None = None
) -> DataFrame:
    """Return the `LEVELS`, `available` tokens and `budget` that `mix_sources` uses for each leaf of positive weight.

    A branch that cannot supply its share is used in full, and the shortfall is redistributed to its siblings by weight.
    Only what they cannot cover passes to the parent's siblings. A corpus that is too small is used in full.
    """
    return _allocate_leaf_budgets(
        _count_document_tokens(docs, settings, token_count), settings
    )


def _count_document_tokens(
    docs: DataFrame, settings: MixSettings, token_count: Column | None
) -> DataFrame:
    lang, source = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("lang", "source")
    )
    domain = F.coalesce(
        _map_lookup(settings.domain_of_source, "string", source), F.lit(OTHER_DOMAIN)
    )
    n_tokens = (word_count() if token_count is None else token_count).cast("long")
    leaf = F.struct(
        domain.alias("domain"),
        lang.alias("lang"),
        source.alias("source"),
        n_tokens.alias("n_tokens"),
    )
    valid_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", leaf.alias("leaf")
    )
    deduplicated = (
        valid_docs.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.min("leaf").alias("leaf"))
    )
    return deduplicated.select("doc_id", "leaf.*").filter(F.col("n_tokens") > 0)


def _allocate_leaf_budgets(doc_tokens: DataFrame, settings: MixSettings) -> DataFrame:
    """Sum capacities bottom-up, then allocate budgets top-down, so no branch gets more than its leaves can supply."""
    level_weights = zip(
        LEVELS,
        (settings.domain_weights, settings.lang_weights, settings.source_weights),
        strict=True,
    )
    weights = {
        level: F.coalesce(_map_lookup(values, "double", F.col(level)), F.lit(1.0))
        for level, values in level_weights
    }
    leaf_totals = (
        doc_tokens.groupBy(*LEVELS)
        .agg(F.sum("n_tokens").alias("available"))
        .filter(F.least(*weights.values()) > 0)
    )
    leaves = checkpoint(leaf_totals.withColumn(_ROOT, F.lit(0)))

    total_budget = (
        F.sum("available") * settings.corpus_share
        if settings.tokens is None
        else F.lit(settings.tokens)
    )
    nodes = leaves.groupBy(_ROOT).agg(total_budget.cast("double").alias("budget"))
    path = [_ROOT]
    for level, weight in weights.items():
        children = leaves.groupBy(*path, level).agg(
            F.sum("available").alias("available")
        )
        weighted = children.withColumns(
            {"weight": weight, "capacity": F.col("available") * settings.max_epochs}
        )
        nodes = _allocate_to_children(
            weighted, nodes.select(*path, "budget"), path, level
        )
        path = [*path, level]
    return nodes.select(
        *LEVELS, "available", F.round("budget").cast("long").alias("budget")
    )


def _allocate_to_children(
    children: DataFrame, parents: DataFrame, path: Sequence[str], child_col: str
) -> DataFrame:
    """Allocate by water-filling: each child gets min(capacity, weight * level), with one fill level per parent.

    Children saturate in order of capacity per unit of weight. Each child yields a candidate level, assuming that all
    earlier children are saturated and the rest share the remaining budget. The true level is the highest candidate.
    """
    order = [F.col("capacity") / F.col("weight"), child_col]
    ranked = checkpoint(
        with_running_totals(children, path, order, capacity="capacity", weight="weight")
    )
    remaining_budget = F.col("budget") - (F.col("capacity_through") - F.col("capacity"))
    remaining_weight = F.greatest(
        F.col("weight_total") - F.col("weight_through"), F.lit(0.0)
    ) + F.col("weight")
    fill_levels = (
        ranked.join(parents, list(path))
        .groupBy(*path)
        .agg(F.max(remaining_budget / remaining_weight).alias("level"))
    )
    budget = F.least("capacity", F.col("level") * F.col("weight"))
    return ranked.join(checkpoint(fill_levels), list(path)).withColumn("budget", budget)


def _map_lookup(mapping: Mapping, value_type: str, key: Column) -> Column:
    map_col = F.map_from_arrays(
        array_literal(list(mapping), "string"),
        array_literal(list(mapping.values()), value_type),
    )
    return F.try_element_at(map_col, key)
