"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a target of 1.6 times its size contributes one full copy of every document. The remaining 0.6
is an unequal-probability sample: documents are ranked by random odds divided by their inclusion odds,
and selected in that order until the sample reaches its fixed size. Document text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.llm.frames import (
    null_safe_group_key,
    temp_column_name,
    with_running_total,
    deterministic_uniform,
    with_struct_fields,
)
from lendmart.llm.text import bind_once, sanitized_text, word_count
from lendmart.operators.joins import join_dimension
from lendmart.session import materialise

# Priorities are quantized to this many steps per doubling to bound the distinct priorities per source.
_PRIORITY_STEPS = 8


def _build_sampling_unit(size: Column, size_exponent: float, seed: int) -> Column:
    """Build a struct of a document's sampling inputs: ``size``, ``priority`` and random ``odds``."""
    uniform_draw = deterministic_uniform(seed, "doc_id", "text")

    def build_struct(size: Column) -> Column:
        steps = F.rint(F.log2(size) * size_exponent * _PRIORITY_STEPS)
        priority = F.pow(2.0, steps / _PRIORITY_STEPS)
        return F.struct(
            size.alias("size"),
            priority.alias("priority"),
            bind_once(uniform_draw, lambda u: u / (1 - u)).alias("odds"),
        )

    return bind_once(F.greatest(size.cast("long"), F.lit(0)), build_struct)


def _pareto_rank(odds: Column, priority: Column, scale: Column) -> Column:
    """Return random odds divided by inclusion odds, or 0 if the inclusion probability reaches 1."""
    inclusion_prob = scale * priority
    return F.when(inclusion_prob >= 1, 0.0).when(
        inclusion_prob > 0, odds * (1 - inclusion_prob) / inclusion_prob
    )


def _allocate_source_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the total size by ``weight``, redistributing any excess until no source exceeds its cap."""
    cap = (max_copies * F.col("source_size")).cast("double")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= size_per_weight * weight
        remaining_budget = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = F.least(cap, size_per_weight * weight)
    full_copies = F.floor(F.coalesce(F.try_divide(target, "source_size"), F.lit(0)))
    return sources.withColumns(
        {
            "target": target,
            "whole": full_copies,
            "rest": target - full_copies * F.col("source_size"),
        }
    )


def _compute_sampling_scales(
    priority_classes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute the ``scale`` per source at which the expected sample size equals ``rest``.

    Inclusion probabilities are min(1, scale * priority). Each number of top priorities capped at
    probability 1 gives one candidate scale, and the largest candidate is the solution.
    """
    priority_window = Window.partitionBy("source").orderBy(F.desc("priority"))
    capped_size = F.sum("size").over(priority_window) - F.col("size")
    uncapped_weighted_size = F.sum(F.col("size") * F.col("priority")).over(
        priority_window.rowsBetween(0, Window.unboundedFollowing)
    )
    candidates = priority_classes.where("size > 0").join(
        targets.where("rest > 0"), "source"
    )
    candidate_scales = candidates.select(
        "source",
        "rest",
        ((F.col("rest") - capped_size) / uncapped_weighted_size).alias("scale"),
    )
    return candidate_scales.groupBy("source", "rest").agg(F.max("scale").alias("scale"))


def _compute_rank_cutoffs(units: DataFrame, scales: DataFrame) -> DataFrame:
    """Compute the ``last_rank`` cutoff per source that brings the sample size closest to ``rest``."""
    rank = _pareto_rank(F.col("odds"), F.col("priority"), F.col("scale"))
    ranked_units = join_dimension(
        units.where("size > 0"), scales, ["source"]
    ).withColumn("rank", rank)
    size_by_rank = ranked_units.groupBy("source", "rest", "scale", "rank").agg(
        F.sum("size").alias("size")
    )
    sampled_ranks = with_running_total(
        size_by_rank, ["source"], [F.col("rank")], "size"
    ).where("before + size / 2 <= rest")
    return sampled_ranks.groupBy("source", "scale").agg(
        F.max("rank").alias("last_rank")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 4,
    size: Column | None = None,
    size_exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each document appears in the mix, up to ``max_copies``.

    ``weights`` has ``source`` and ``weight`` columns; ``total_share`` times the corpus size is allocated
    across the sources. Also adds the document's ``size`` (word count by default), the size it contributes
    (``taken``), and its source's ``source_size`` and ``target``. A source deviates from its target by at
    most half its largest document, so a ``size`` of 1 samples a fixed number of documents. The sampling
    probability grows with size to the power ``size_exponent``. The mix is deterministic for the same rows.

    Null is treated as a regular source. A source without a positive weight has a target of 0, and multiple
    weights for a source are summed. Zero-size documents, such as null and empty texts, get no copies. Rows
    with the same id and text tie in rank and are sampled as one large document.
    """
    sampling_unit = _build_sampling_unit(
        word_count(sanitized_text()) if size is None else size, size_exponent, seed
    )
    source = null_safe_group_key("source").alias("source")
    units = materialise(documents.select(source, F.inline(F.array(sampling_unit))))
    priority_classes = materialise(
        units.groupBy("source", "priority").agg(F.sum("size").alias("size"))
    )
    sanitized_weight = F.greatest(
        F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    weights = weights.groupBy(source).agg(F.sum(sanitized_weight).alias("weight"))
    sources = (
        priority_classes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source", "left")
    )
    targets = _allocate_source_targets(
        materialise(sources.fillna(0.0, "weight")), total_share, max_copies
    )
    plans = targets.join(
        _compute_rank_cutoffs(
            units, _compute_sampling_scales(priority_classes, targets)
        ),
        "source",
        "left",
    )

    join_key = temp_column_name()
    plan_col = temp_column_name()
    plans = plans.select(
        F.col("source").alias(join_key),
        F.struct(*plans.drop("source").columns).alias(plan_col),
    )

    def allocate_copies(unit: Column) -> Column:
        plan = F.col(plan_col)
        is_sampled = (
            _pareto_rank(unit["odds"], unit["priority"], plan["scale"])
            <= plan["last_rank"]
        )
        copies = F.when(
            unit["size"] > 0, plan["whole"] + is_sampled.eqNullSafe(True).cast("int")
        ).otherwise(0)
        contributed_size = (copies * unit["size"]).alias("taken")
        return F.struct(
            unit["size"],
            plan["source_size"],
            plan["target"],
            contributed_size,
            copies.cast("int").alias("copies"),
        )

    documents_with_plan = join_dimension(
        documents.withColumn(join_key, source), plans, [join_key], "left"
    )
    return with_struct_fields(
        documents_with_plan, bind_once(sampling_unit, allocate_copies)
    ).drop(join_key, plan_col)


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each row from :func:`plan_mix` ``copies`` times."""
    copy_col = temp_column_name()
    return mix_plan.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(copy_col)
