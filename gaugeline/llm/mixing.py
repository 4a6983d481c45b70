"""Mix sources to target weights using weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each
document draws an exponential key divided by its weight, and the smallest keys are selected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    format_string,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    nanvl,
    regexp_substr,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from gaugeline.functions.evaluation import evaluate_once
from gaugeline.llm.columns import (
    WORD_PATTERN,
    select_with_passthrough,
    count_matches,
    restore_passthrough,
    text_or_empty,
)
from gaugeline.llm.execution import materialise
from gaugeline.skew.lookup import lookup
from gaugeline.skew.series import MergeableAggregate, OrderedSeries
from gaugeline.workspace import stage

SourceWeights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-9
_MANTISSA_BITS = 52

# Keys are stored in log space, where a unit interval holds at most 1/e of a source for any weights.
_BANDS_PER_UNIT = 1024


def letter_ratio() -> Column:
    """Return a simple quality score: the fraction of characters that are letters or whitespace."""
    text = text_or_empty()
    return 1 - try_divide(count_matches(text, r"[^\p{L}\s\p{M}]"), length(text))


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    total_share: float = 1.0,
    most_epochs: float = 1.0,
    quality: Column | None = None,
    seed: int = 0,
    whole_documents: bool = False,
) -> DataFrame:
    """Compute ``taken``, the number of words sampled from each document for a mix by ``source``.

    The mix has ``total_share`` times the corpus word count, split across sources by ``weights``:
    either a mapping by name, where missing names get zero weight, or a sequence cycled over the
    sources in code-point order. Each source is capped at ``most_epochs`` times its word count, and
    the excess is redistributed to the others. A source first contributes full epochs. The remainder
    is sampled in key order, favouring documents with higher ``quality``. The last document, however
    long, contributes only the words still needed. With ``whole_documents`` it is either included in
    full or dropped, whichever is closer to the target.

    Also adds the document's word count as ``size``, its source's ``source_size`` and ``target``,
    and its number of ``copies``, the last of which may be partial. A null source is treated as a
    separate source and sorts last. A null, NaN or non-positive quality is treated as the minimum.
    A key's random draw depends only on the seed, id and text, so reruns are deterministic, and
    duplicate rows or other ties contribute equal fractions.
    """
    keyed_docs = select_with_passthrough(
        docs,
        stratum=coalesce(concat(lit("0"), "source"), lit("1")),
        size=evaluate_once(count_matches(text_or_empty(), WORD_PATTERN)),
        key=_log_sampling_key(lit(1.0) if quality is None else quality, seed),
    )

    def build_sampling_plan() -> DataFrame:
        band = floor(col("key") * _BANDS_PER_UNIT).alias("band")
        draws = stage(keyed_docs.select("stratum", "size", "key", band))
        sources = stage(
            draws.groupBy("stratum").agg(F.sum("size").alias("source_size"))
        )
        targets = _compute_source_targets(
            _with_source_weights(sources, weights), total_share, most_epochs
        )
        return _with_cutoff_keys(stage(targets), draws)

    docs_with_plan = lookup(
        keyed_docs,
        materialise(docs.sparkSession, build_sampling_plan),
        ["stratum"],
        ["key"],
    )
    key = col("key")
    size = col("size")
    epochs = col("epochs")
    last_share = F.round("last_share") if whole_documents else col("last_share")
    sampled_share = when(key < col("last_key"), 1.0).when(
        key == col("last_key"), last_share
    )
    share = sampled_share.otherwise(0.0)
    taken = size * epochs + F.round(size * share).cast("long")
    copies = ceil(coalesce(try_divide(taken, size), epochs + share)).cast("int")
    size_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return restore_passthrough(docs_with_plan, **size_cols, taken=taken, copies=copies)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column.

    The ``text`` of a partial copy is truncated after the last sampled word.
    """
    epochs = explode(sequence(lit(0), col("copies") - 1))
    remaining_words = col("taken") - col("epoch") * col("size")
    truncated_text = regexp_substr(
        "text", format_string(r"\A(?:\s*+\S++){%d}+", remaining_words)
    )
    text = when(remaining_words < col("size"), truncated_text).otherwise(col("text"))
    return (
        mixed.filter("copies > 0").withColumn("epoch", epochs).withColumn("text", text)
    )


def _log_sampling_key(quality: Column, seed: int) -> Column:
    bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _MANTISSA_BITS
    )
    uniform = (bits + 0.5) / 2**_MANTISSA_BITS
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    return log(-log(uniform) / least(weight, lit(1 / _MIN_QUALITY)))


def _with_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        strata = ["1" if name is None else f"0{name}" for name in weights]
        weight_by_stratum = map_from_arrays(
            lit(strata), lit([float(w) for w in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(weight_by_stratum[col("stratum")], lit(0.0))
        )
    weight_cycle = lit([float(weight) for weight in weights])
    numbered = OrderedSeries.of(sources, [], ["stratum"]).numbered("place").rows
    return numbered.withColumn(
        "weight", weight_cycle[(col("place") - 1) % len(weights)]
    ).drop("place")


def _compute_source_targets(
    sources: DataFrame, total_share: float, most_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remaining word ``budget``.

    Uses water-filling: a target is the weight times a common level, limited to the source's cap.
    Sources reach their caps in order of cap / weight. For any source, assuming that all earlier
    ones are capped gives a lower bound on the level, and the true level is the largest such bound.
    """
    weight = col("weight")
    cap = col("cap")
    size = col("source_size")
    total_target = sources.agg(F.sum(size) * float(total_share)).scalar()
    capped = sources.withColumn("cap", size * float(most_epochs))
    ordered_sources = OrderedSeries.of(
        capped.filter(weight > 0).withColumn("fills_at", cap / weight),
        [],
        ["fills_at", "stratum"],
    )
    running_totals = ordered_sources.with_folds(
        running={
            "caps_so_far": MergeableAggregate.sum(cap),
            "weight_so_far": MergeableAggregate.sum(weight),
        },
        whole={"all_weight": MergeableAggregate.sum(weight)},
    ).rows
    uncapped_weight = col("all_weight") - col("weight_so_far") + weight
    levels = running_totals.select(
        ((total_target - col("caps_so_far") + cap) / uncapped_weight).alias("level")
    )
    level = coalesce(levels.agg(F.max("level")).scalar(), lit(0.0))
    return (
        capped.select("stratum", size, least(cap, weight * level).alias("target"))
        .withColumn("epochs", coalesce(floor(try_divide("target", size)), lit(0)))
        .withColumn("budget", col("target") - col("epochs") * size)
    )


def _with_cutoff_keys(targets: DataFrame, draws: DataFrame) -> DataFrame:
    """Add the cutoff key that exhausts each source's budget, and the fraction sampled at that key.

    The prefix sum runs over bands of keys first and then within a single band, so no task sorts
    more than a small fraction of even the largest source.
    """
    cutoff_bands = _find_budget_cutoff(
        draws, targets.select("stratum", "budget"), ["stratum"], "band"
    )
    cutoff_bands = stage(cutoff_bands.drop("size"))
    draws_in_band = lookup(draws, cutoff_bands, ["stratum", "band"], ["key"], "semi")
    cutoff_keys = _find_budget_cutoff(
        draws_in_band, cutoff_bands, ["stratum", "band"], "key"
    ).selectExpr("stratum", "key AS last_key", "budget / size AS last_share")
    return targets.drop("budget").join(cutoff_keys, "stratum", "left")


def _find_budget_cutoff(
    draws: DataFrame, budgets: DataFrame, keys: list[str], order: str
) -> DataFrame:
    """Find the ``order`` value that exhausts each budget, with its size and the budget left for it."""
    group_sizes = (
        draws.groupBy(*keys, order).agg(F.sum("size").alias("size")).join(budgets, keys)
    )
    preceding_size = F.sum("size").over(Window.partitionBy(*keys).orderBy(order)) - col(
        "size"
    )
    remaining_budgets = group_sizes.withColumn("budget", col("budget") - preceding_size)
    return remaining_budgets.filter("budget > 0 AND budget <= size")
