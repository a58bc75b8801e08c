"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Among the sampling rates that meet each source's target word count, those closest to 1 in relative
entropy are ``exp(tilt * size)``, with one tilt per source (Hainmueller, 2012), capped at the copy
limit. The tilts minimise a convex dual. Its Hessian is diagonal, so a Newton step for all sources
is a single aggregation over a document size histogram that is much smaller than the corpus.

Rates are then rounded to integer copy counts while keeping each source close to its target.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoland.llm.rows import (
    with_node_id,
    null_to_empty,
    repeat_rows,
    row_key,
    text_digest,
)
from echoland.operators.skew import broadcast_or_salted_join, with_running_total
from echoland.storage.scratch import materialize

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-5
_COARSE_TOLERANCE = 0.01
_HASH_RANGE = 1 << 52

# Priority offset larger than any random difference between two priorities.
_FULL_RANKING_LIMIT = 200


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for the source mix.

    Sources share ``budget`` times the total word count, with at most ``most_copies`` copies of any
    document. Rates are ``exp(tilt * size**length_power)``. A ``length_power`` of 1 weights documents
    equally in the entropy, so long ones are tilted most. A value of 0 weights words equally, giving
    each source a single rate.
    """

    budget: float = 1.0
    most_copies: int = 3
    length_power: float = 1.0
    seed: int = 0


def cyclic_weights(
    documents_df: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    is_null = F.col("source").isNull()
    sources_df = documents_df.select("source").distinct().withColumn("last", is_null)
    chunk_key = F.struct(is_null, F.substring("source", 1, 3))
    ranked_df = with_running_total(
        sources_df, [], ["last", "source"], F.lit(1), chunk_key
    )
    weight_index = ((F.col("running_total") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def plan_mix(
    documents_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies to sample of each row of ``documents_df`` (doc_id, source, text).

    ``weights_df`` has one (source, weight) row per source; unlisted sources are not sampled. Targets
    are capped at ``most_copies`` times the source size, and the excess is redistributed by weight.
    The output columns are doc_id, key (a row digest), size (whitespace-delimited word count),
    source_size, target, rate and copies.

    Null is treated as a regular source. Null or empty text has size 0 and no copies. Duplicate rows
    and rows with null IDs are preserved. Other columns are ignored. The plan is deterministic for
    the given rows and seed, regardless of row order or partitioning.
    """
    sizes_df = documents_df.select(
        "doc_id",
        _document_key().alias("key"),
        _source_key(),
        F.regexp_count(null_to_empty("text"), F.lit(r"\S+"))
        .cast("bigint")
        .alias("size"),
    )
    sizes_df = materialize(with_node_id(sizes_df), "sizes")
    histogram_df = materialize(sizes_df.groupBy("stratum", "size").count(), "histogram")
    sources_df = _solve_tilts(
        histogram_df, _compute_source_targets(histogram_df, weights_df, config), config
    )

    rate = _sampling_rate(config)
    rounding_gaps_df = (
        histogram_df.join(sources_df, "stratum")
        .groupBy(*sources_df.columns)
        .agg(
            (F.col("target") - F.sum(_words() * F.floor(rate))).alias("missing"),
            (F.sum(_words() * F.ceil(rate)) - F.col("target")).alias("spare"),
        )
    )
    rates_df = broadcast_or_salted_join(
        sizes_df, rounding_gaps_df, "stratum", "node"
    ).withColumn("rate", rate)
    copies = F.floor("rate") + F.coalesce("extra", F.lit(0))
    return rates_df.join(_sample_extra_copies(rates_df, config), "node", "left").select(
        "doc_id", "key", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def mix_documents(
    documents_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, preserving all columns."""
    plan_df = (
        plan_mix(documents_df, weights_df, config)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    return repeat_rows(documents_df, _document_key(), plan_df)


def _document_key() -> Column:
    return row_key("doc_id", "source", text_digest())


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return null_to_empty(F.concat(F.lit("="), F.col("source").cast("string"))).alias(
        "stratum"
    )


def _words() -> Column:
    return F.col("size") * F.col("count")


def _length_factor(config: MixConfig) -> Column:
    return F.pow("size", config.length_power)


def _sampling_rate(config: MixConfig) -> Column:
    """Return the sampling rate, rounded so that floating-point summation order does not affect it."""
    max_rate = F.lit(float(config.most_copies))
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(F.col("target") >= max_rate * F.col("source_size"), max_rate)
        .otherwise(
            F.round(F.least(F.exp(F.col("tilt") * _length_factor(config)), max_rate), 9)
        )
    )


def _compute_source_targets(
    histogram_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, document count, and min, max and mean length factor."""
    length_factor = F.when(F.col("size") > 0, _length_factor(config))
    sources_df = materialize(
        histogram_df.groupBy("stratum")
        .agg(
            F.sum(_words()).alias("source_size"),
            F.sum("count").alias("documents"),
            F.min(length_factor).alias("least_lever"),
            F.max(length_factor).alias("most_lever"),
            F.try_divide(F.sum(_words() * length_factor), F.sum(_words())).alias(
                "mean_lever"
            ),
        )
        .join(
            weights_df.groupBy(_source_key()).agg(F.sum("weight").alias("weight")),
            "stratum",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))),
        "sources",
    )
    weight = F.col("weight")
    cap = config.most_copies * F.col("source_size")

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        remaining_budget = config.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", F.least(level * weight, cap)).drop(
                "weight"
            )
        level = next_level


def _solve_tilts(
    histogram_df: DataFrame, sources_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for the tilts at which the dual's gradient (sampled words minus target) is zero.

    Falls back to geometric bisection when a Newton step leaves the bracket containing the root.
    """
    fixed_columns = ["stratum", "source_size", "documents", "target"]
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bounds = log_ratio / F.col("least_lever"), log_ratio / F.col("most_lever")
    state_df = sources_df.select(
        *fixed_columns,
        (log_ratio / F.col("mean_lever")).alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )

    rate = _sampling_rate(config)
    tilt = F.col("tilt")
    gradient = F.col("gradient")
    is_unconverged = F.abs(gradient) > _TOLERANCE * F.col("target") + 1e-9 * F.col(
        "source_size"
    )
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, "hessian")
    bracketed_tilt = F.when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
    bracketed_tilt = bracketed_tilt.otherwise(F.signum(tilt) * F.sqrt(low * high))
    derivatives = (
        (F.sum(_words() * rate) - F.col("target")).alias("gradient"),
        F.sum(
            F.when(rate < config.most_copies, _words() * _length_factor(config) * rate)
        ).alias("hessian"),
    )
    for _ in range(_MAX_NEWTON_STEPS):
        by_source = histogram_df.join(state_df, "stratum").groupBy(*state_df.columns)
        derivatives_df = materialize(by_source.agg(*derivatives), "tilts")
        if derivatives_df.filter(is_unconverged).isEmpty():
            return derivatives_df.select(*fixed_columns, "tilt")
        next_tilt = F.when(is_unconverged, bracketed_tilt).otherwise(tilt)
        state_df = derivatives_df.select(
            *fixed_columns,
            next_tilt.alias("tilt"),
            low.alias("low"),
            high.alias("high"),
        )
    raise ArithmeticError(f"the mix is not balanced after {_MAX_NEWTON_STEPS} steps")


def _sample_extra_copies(rates_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the nodes sampled more than ``floor(rate)`` times, with their number of extra copies.

    Pareto sampling (Rosen, 1997) ranks documents so that each one's inclusion probability is close
    to the fractional part of its rate. They are selected in order while they fit the source's word
    deficit, starting with any that are required to reach the target. While a source is outside
    tolerance, as can happen with a few long documents, further passes reduce the deficit, with
    previously selected documents ranked last. The final pass selects one more document if
    overshooting ends closer to the target.
    """
    size = F.col("size")
    deficit = F.col("missing")
    fraction = F.col("rate") % 1
    uniform = (
        F.pmod(F.xxhash64("key", F.lit(config.seed)), F.lit(_HASH_RANGE)) + 0.5
    ) / _HASH_RANGE
    priority_boost = F.when(size > F.col("spare"), _FULL_RANKING_LIMIT).otherwise(0)
    priority = (
        F.log(uniform / (1 - uniform))
        - F.log(fraction / (1 - fraction))
        - priority_boost
    )
    candidates_df = rates_df.filter(fraction > 0).select(
        *("node", "stratum", "documents", "target", "size", "missing"),
        priority.alias("priority"),
        F.floor("rate").alias("copies"),
    )
    # Split a source of n documents into about sqrt(n) chunks of about sqrt(n) rows each.
    chunk_key = F.floor(F.col("priority") * F.sqrt("documents") / 8)
    extra = F.col("extra")
    exceeds_tolerance = deficit > _COARSE_TOLERANCE * F.col("target")

    selected_dfs, is_last_pass = [], False
    while not is_last_pass:
        candidates_df = materialize(candidates_df, "waiting")
        is_last_pass = candidates_df.filter(
            exceeds_tolerance & (size <= deficit)
        ).isEmpty()
        capacity = deficit + size / 2 if is_last_pass else deficit
        eligible_size = F.when(size <= capacity, size).otherwise(0)
        ranked_df = with_running_total(
            candidates_df, ["stratum"], ["priority", "node"], eligible_size, chunk_key
        )
        is_selected = (size <= capacity) & (F.col("running_total") <= capacity)
        ranked_df = ranked_df.select(
            *candidates_df.columns, is_selected.cast("int").alias("extra")
        )
        ranked_df = materialize(ranked_df, "queue")
        selected_dfs.append(ranked_df.filter(extra == 1))
        selected_words_df = ranked_df.groupBy("stratum").agg(
            F.sum(size * extra).alias("used")
        )
        column_updates = {
            "missing": deficit - F.col("used"),
            "copies": F.col("copies") + extra,
            "priority": F.col("priority") + _FULL_RANKING_LIMIT * extra,
        }
        candidates_df = (
            broadcast_or_salted_join(ranked_df, selected_words_df, "stratum", "node")
            .withColumns(column_updates)
            .filter((size < 2 * deficit) & (F.col("copies") < config.most_copies))
            .filter((extra == 0) | exceeds_tolerance)
            .select(candidates_df.columns)
        )
    return (
        reduce(DataFrame.unionByName, selected_dfs)
        .groupBy("node")
        .agg(F.sum(extra).alias("extra"))
    )
