"""Mix sources to target weights using entropy balancing and rounding to integer copy counts.

Reweighting sources also shifts the document length distribution. Sampling rates are therefore also
balanced on the proportions of medium and long documents, which preserves the corpus's length
distribution as far as the targets allow.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.balancing import solve_balancing_dual, capped_rate
from tillhouse.llm.corpus import WORD, doc_id, row_hash, text_or_empty
from tillhouse.operators.broadcasting import broadcast_if_small
from tillhouse.operators.frames import (
    create_literal_df,
    materialize,
    materialize_with_metrics,
)
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.ordering import add_row_numbers, add_running_totals

Weights = Mapping[str | None, float] | Sequence[float]

_ROW_KEY_COLUMNS = ["source", "doc_id", "row_hash"]
# Regularization strength for the length distribution correction, as a fraction of the budget.
_STIFFNESS = 0.001
# Document size at which membership in each class is 0.5. Membership rises smoothly from 0 to 1.
_LENGTH_CLASSES = {"medium": 256, "lengthy": 4096}


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to include in the mix. Sizes are in words.

    ``weights`` maps each source to its weight (0 if missing), or is a list that is cycled over the
    sources in code point order, nulls last. The budget, ``share`` of the corpus size, is allocated
    to sources by weight. Each target is capped at ``max_copies`` times its source's size; the
    excess is redistributed to the other sources by weight.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    (words), ``source``, ``rate`` and ``copies``, which is the rate rounded down or up. A source's
    sampled word count is within half a document of its target. The plan is deterministic per seed.

    Null or empty texts have size 0, and long texts are never split. A null source or id is treated
    as a regular value. Rows with the same source, id and text are rounded together as one
    document. Other columns are ignored, and empty input produces empty output.
    """
    plan = _build_mix_plan(documents, weights, share, max_copies, seed)
    return _replicate_rows(plan, col("rows")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with its columns unchanged, by its copy count from :func:`plan_mix`."""
    plan = _build_mix_plan(documents, weights, share, max_copies, seed)
    copies = broadcast_if_small(
        materialize(plan.filter("copies > 0").select(*_ROW_KEY_COLUMNS, "copies"))
    )
    rows = documents.select(struct("*").alias("row"), *_row_key())
    return _replicate_rows(
        join_null_safe(rows, copies, _ROW_KEY_COLUMNS), col("copies")
    ).select("row.*")


def _row_key() -> list[Column]:
    return [col("source").cast("string").alias("source"), doc_id(), row_hash()]


def _replicate_rows(
    rows: DataFrame, n_copies: Column, chunk_size: int = 2**16
) -> DataFrame:
    """Repeat each row ``n_copies`` (> 0) times, exploding in two steps to bound the array size."""
    chunks = rows.withColumn(
        "first", explode(sequence(lit(1), n_copies, lit(chunk_size)))
    )
    copy_indices = sequence("first", least(col("first") + chunk_size - 1, n_copies))
    return chunks.withColumn("copy", explode(copy_indices))


def _build_mix_plan(
    documents: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint").alias("size")
    classes = {
        name: col("size") / (col("size") + n) for name, n in _LENGTH_CLASSES.items()
    }
    unique_docs, totals = materialize_with_metrics(
        documents.groupBy(*_row_key(), size)
        .agg(count("*").alias("rows"))
        .withColumn("tokens", col("size") * col("rows")),
        tokens=zeroifnull(F.sum("tokens")),
        **{
            name: zeroifnull(F.sum(col("tokens") * weight))
            for name, weight in classes.items()
        },
    )
    centered = {
        name: classes[name] - totals[name] / max(totals["tokens"], 1)
        for name in classes
    }
    cells = unique_docs.groupBy("source", "size").agg(F.sum("tokens").alias("tokens"))
    cells = materialize(cells.withColumns(centered))
    features = list(centered)

    budget = share * totals["tokens"]
    source_sizes = cells.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    targets = _with_targets(
        materialize(_with_weights(source_sizes, weights)), budget, max_copies
    )
    sources, slopes = solve_balancing_dual(
        cells, targets, features, max_copies, _STIFFNESS * max(budget, 1)
    )
    joined = join_null_safe(
        unique_docs.withColumns(centered), broadcast_if_small(sources), ["source"]
    )
    return _with_copies(
        joined.withColumn("rate", capped_rate(max_copies, slopes, features)),
        max_copies,
        seed,
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        schema = {"source": "string", "weight": "double"}
        source_weights = create_literal_df(
            sources.sparkSession, list(weights.items()), schema
        )
        return join_null_safe(sources, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    numbered = add_row_numbers(sources, [asc_nulls_last("source")])
    return numbered.select(
        *sources.columns, get(weight_array, weight_index).alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weighted water-filling, iterating until no more sources are capped."""
    capacity = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        capped = capacity <= words_per_weight * col("weight")
        allocated, uncapped_weight = sources.agg(
            zeroifnull(F.sum(when(capped, capacity))),
            F.sum(when(~capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - allocated) / uncapped_weight <= words_per_weight
        ):
            target = least(capacity, words_per_weight * col("weight"))
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = (budget - allocated) / uncapped_weight


def _with_copies(rates: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Round rates by Pareto order sampling (Rosén, 1997) until the source's target is reached.

    A document's probability of an extra copy is close to the fractional part of its rate. Running
    totals are range-partitioned, so a source of any size is distributed across many tasks.
    """
    # Round off floating-point noise caused by the summation order in the Newton steps.
    rates = rates.withColumn("rate", F.round("rate", 6)).withColumn(
        "whole", floor("rate")
    )
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), *_ROW_KEY_COLUMNS), 12) + 0.5
    ) / 2**52
    fraction = col("rate") - col("whole")
    odds = try_divide(draw * (1 - fraction), (1 - draw) * fraction)
    below_cap = col("whole") < max_copies
    extra_tokens = when(below_cap, col("tokens")).otherwise(0)
    cumulative = add_running_totals(
        rates.withColumns({"odds": odds, "draw": draw}),
        [asc_nulls_last("odds"), "draw", "doc_id", "row_hash"],
        {"whole": col("whole") * col("tokens"), "extra": extra_tokens},
        ["source"],
    )
    round_up = col("total_whole") + col("running_extra") - extra_tokens / 2 < col(
        "target"
    )
    return cumulative.withColumn(
        "copies", col("whole") + (below_cap & round_up).cast("int")
    )
