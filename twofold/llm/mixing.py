"""Mix sources into one training sequence, using weights that vary over the course of training.

Each source has a *schedule*: linearly interpolated weights at evenly spaced points from the start
of training to the end. The integral of the schedule is the source's overall weight, which sets
its target word count. Its documents are taken in a seeded order, epoch after epoch, while they
fit within the target, followed by the document that best fills the remaining gap. Each document
is assigned the training position at which the source's cumulative scheduled word count reaches
the document's midpoint, and a range sort on that position interleaves all sources.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from twofold.functions.columns import column, columns
from twofold.llm.frames import freeing_shuffles, word_count
from twofold.operators.ordering import running_totals
from twofold.operators.skew import SkewSafeLookup
from twofold.runtime import materialize_parquet

MIX_COLUMNS = ("size", "source_size", "target", "turn", "epoch", "position")

_SLICES_PER_PARTITION = 4


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 1234,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    keep_text: bool = True,
    keep_unused: bool = False,
) -> DataFrame:
    """Build the training sequence, with one row per sampled document and epoch, sorted by ``position``.

    ``schedules`` has one row per source, with ``source_column`` and an array ``schedule``; a single
    weight means a constant schedule. The budget, ``budget_share`` of the total word count, is split
    by overall weight. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Documents are never split, so a source misses its target by at most
    half a document.

    These columns are added or replaced:

    - ``size`` and ``source_size``: word counts of the document and its source;
    - ``target``: the source's target word count;
    - ``turn``: the document's zero-based index within each epoch of its source;
    - ``epoch``: the zero-based epoch, and ``position``: training progress, from 0 to 1.

    The result is deterministic for given rows and seed, regardless of partitioning. Null is treated
    as a regular source. Missing schedules and null, negative or non-finite weights count as 0.
    Null and empty texts have no words and are never sampled. Duplicate rows are treated as
    separate documents.

    Args:
        keep_text: if False, drop the text column before any shuffle.
        keep_unused: if True, append unused documents with null epoch and position.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1."
        )
    spark = docs.sparkSession
    passthrough_columns = docs.drop(
        *MIX_COLUMNS, *([] if keep_text else [text_column])
    ).columns
    n_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    sized_docs = docs.select(
        struct(*columns(passthrough_columns)).alias("row"),
        _source_key(source_column),
        word_count(text_column).alias("size"),
        xxhash64(lit(seed), column(id_column), column(text_column)).alias("draw"),
        lit(1).alias("n_rows"),
    )

    # Slice by hash range so that a source of any size is distributed evenly across tasks.
    sliced = sized_docs.withColumn(
        "slice", shiftright("draw", 64 - n_slices.bit_length())
    )
    with freeing_shuffles(spark):
        ranked_docs = running_totals(
            sliced, ["source"], "slice", [col("draw")], ["size", "n_rows"]
        )
    sources = ranked_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize_parquet(
        sources.join(_integrate_schedules(schedules, source_column), "source", "left")
    )
    targets = _with_closing_documents(
        _with_targets(sources, budget_share, max_epochs), ranked_docs
    )

    n_epochs = _n_epochs_within_target() + col("n_rows_through").eqNullSafe(
        col("closing")
    ).cast("int")
    epochs = when(n_epochs > 0, sequence(lit(0), n_epochs - 1))
    samples = _join_targets(ranked_docs, targets).withColumn(
        "epoch", (explode_outer if keep_unused else explode)(epochs)
    )
    word_offset = col("epoch") * col("source_size") + col("size_through") - col("size")
    words_before = when(
        col("epoch") == _n_epochs_within_target(), col("target") - col("gap")
    ).otherwise(word_offset)
    target_fraction = try_divide(words_before + col("size") / 2, col("target"))
    positioned = _with_position(samples, target_fraction).withColumn(
        "turn", col("n_rows_through") - 1
    )
    ordered = positioned.orderBy(col("position").asc_nulls_last(), "source", "turn")
    return ordered.select("row.*", *MIX_COLUMNS)


def _source_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(column(source_column).alias("name")).alias("source")


def _integrate_schedules(schedules: DataFrame, source_column: str) -> DataFrame:
    """Return each source's ``weights`` (at least two), cumulative integrals ``areas`` and overall ``weight``."""
    source_schedules = schedules.groupBy(_source_key(source_column)).agg(
        F.max(col("schedule").cast("array<double>")).alias("weights")
    )
    sanitized = transform(
        "weights",
        lambda weight: when((weight > 0) & (weight < math.inf), weight).otherwise(0.0),
    )
    weights = col("weights")
    areas = aggregate(
        sequence(lit(1), F.size(weights) - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    return (
        source_schedules.filter(F.size(weights) > 0)
        .withColumn(
            "weights",
            when(F.size(weights) == 1, concat(sanitized, sanitized)).otherwise(
                sanitized
            ),
        )
        .withColumn("areas", areas)
        .withColumn("weight", element_at("areas", -1) / (F.size(weights) - 1))
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing the excess of capped sources by weight."""
    weight = coalesce("weight", lit(0.0))
    max_words = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * scale)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (budget_share * total_words - capped_words)
                / uncapped_weight
            )
            <= scale
        ):
            return sources.withColumn(
                "target", least(weight * scale, max_words.cast("double"))
            )
        scale = next_scale


def _join_targets(ranked_docs: DataFrame, targets: DataFrame) -> DataFrame:
    return SkewSafeLookup.of(targets).joined_to(ranked_docs, ["source"], col("draw"))


def _n_epochs_within_target() -> Column:
    """Count the epochs in which a document ends within its source's target word count."""
    n_epochs = floor(try_divide(col("target") - col("size_through"), "source_size")) + 1
    return when(col("size") > 0, n_epochs).otherwise(0).cast("int")


def _with_closing_documents(targets: DataFrame, ranked_docs: DataFrame) -> DataFrame:
    """Add each source's remaining ``gap`` to its target and the final-epoch ``closing`` document that best fills it."""
    size, gap = col("size"), col("gap")
    remaining_words = (F.max("target") - F.sum(size * _n_epochs_within_target())).alias(
        "gap"
    )
    targets = materialize_parquet(
        targets.join(
            _join_targets(ranked_docs, targets).groupBy("source").agg(remaining_words),
            "source",
        )
    )
    is_unused_in_final_epoch = _n_epochs_within_target() * col("source_size") < col(
        "target"
    )
    candidates = _join_targets(ranked_docs, targets).filter(
        is_unused_in_final_epoch & (size > 0) & (size < 2 * gap)
    )
    closing = min_by(
        "n_rows_through", struct(F.abs(size - gap), "n_rows_through")
    ).alias("closing")
    return targets.join(candidates.groupBy("source").agg(closing), "source", "left")


def _with_position(samples: DataFrame, target_fraction: Column) -> DataFrame:
    """Add the training ``position`` at which the schedule's integral reaches ``target_fraction`` of its total."""
    weights = col("weights")
    areas = col("areas")
    segment = col("stretch")
    n_segments = F.size(weights) - 1
    segment_index = F.size(
        F.filter(
            F.slice(areas, 2, n_segments - 1), lambda boundary: boundary < col("area")
        )
    )
    with_segment = samples.withColumn(
        "area", target_fraction * element_at(areas, -1)
    ).withColumn("stretch", segment_index)

    # Solve start * x + slope * x^2 / 2 = remaining_area within the segment. This form also handles a slope of 0.
    start = get(weights, segment)
    remaining_area = col("area") - get(areas, segment)
    slope = get(weights, segment + 1) - start
    offset = try_divide(
        2 * remaining_area,
        start + sqrt(greatest(start * start + 2 * slope * remaining_area, lit(0.0))),
    )
    return with_segment.withColumn("position", (segment + offset) / n_segments)
