"""Customer segmentation by recency, frequency and monetary (RFM) quintiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.dates import days_between
from tillhouse.functions.money import rounded_percent, cents_to_amount, to_cents
from tillhouse.marts.totals import filter_dated_orders
from tillhouse.operators.frames import materialize
from tillhouse.operators.ordering import (
    grand_total,
    add_row_numbers,
    ntile_from_position,
)
from tillhouse.warehouse.gold import CALENDAR_END

QUINTILES = 5
# Maps each score column to its measure and the sign that makes higher values better.
_SCORE_SPECS = {
    "r_score": ("recency", -1),
    "f_score": ("frequency", 1),
    "m_score": ("cents", 1),
}


def classify_segment(r: Column, f: Column, m: Column) -> Column:
    """Map RFM scores from 1 (worst) to 5 to a segment, using the first matching rule."""
    recent = r >= 4
    frequent = f >= 4
    high_spend = m >= 4
    lapsed = r <= 2
    infrequent = f <= 2
    low_spend = m <= 2
    segment_rules = {
        "Champions": recent & frequent & high_spend,
        "Loyal Customers": recent & frequent,
        "New Customers": recent & infrequent,
        "Big Spenders": high_spend,
        "At Risk": lapsed & frequent,
        "Lost Customers": lapsed & infrequent & low_spend,
    }
    matches = [when(rule, segment) for segment, rule in segment_rules.items()]
    return coalesce(*matches, lit("Regular Customers"))


def _segment_column() -> Column:
    return classify_segment(*map(col, _SCORE_SPECS))


def _rfm_aggregates(as_of: date, condition: Column) -> list[Column]:
    last_order = F.max(when(condition, col("transaction_date")))
    return [
        days_between(last_order, lit(as_of)).alias("recency"),
        count_if(condition).alias("frequency"),
        F.sum(when(condition, to_cents())).alias("cents"),
    ]


def dated_rfm_aggregates(as_of: date) -> list[Column]:
    """Return ``recency``, ``frequency`` and ``dated_cents`` aggregates over dated orders only."""
    recency, frequency, cents = _rfm_aggregates(as_of, isnotnull("transaction_date"))
    return [recency, frequency, cents.alias("dated_cents")]


def compute_rfm_measures(
    orders: DataFrame, as_of: date = CALENDAR_END, buyers: DataFrame | None = None
) -> DataFrame:
    """Compute ``recency``, ``frequency`` and ``cents`` per customer id from dated orders.

    Pass ``buyers`` to reuse materialized :func:`dated_rfm_aggregates` per customer id.
    """
    if buyers is None:
        return (
            filter_dated_orders(orders)
            .groupBy("customer_id")
            .agg(*_rfm_aggregates(as_of, lit(True)))
        )
    return buyers.filter(col("frequency") > 0).select(
        "customer_id", "recency", "frequency", col("dated_cents").alias("cents")
    )


def _add_rfm_scores(measures: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add exact quintile scores and the segment within each ``partition_by`` group.

    The three measures are unpivoted so that one distributed sort ranks them all. Ties are broken by
    customer id. The null customer id is ranked as one customer, last among ties, and then dropped.
    """
    sort_keys = array(*(col(measure) * sign for measure, sign in _SCORE_SPECS.values()))
    unpivoted = measures.select(
        *partition_by, "customer_id", posexplode(sort_keys).alias("measure", "merit")
    )
    ranked = add_row_numbers(
        unpivoted, ["merit", asc_nulls_last("customer_id")], [*partition_by, "measure"]
    ).withColumn(
        "score", ntile_from_position(col("position"), col("row_count"), QUINTILES)
    )
    pivot_aggs = []
    for index, (score, (measure, sign)) in enumerate(_SCORE_SPECS.items()):
        matches_measure = col("measure") == index
        value = (col("merit") * sign).cast(measures.schema[measure].dataType)
        pivot_aggs.append(F.max(when(matches_measure, value)).alias(measure))
        pivot_aggs.append(F.max(when(matches_measure, col("score"))).alias(score))
    return (
        ranked.filter(col("customer_id").isNotNull())
        .groupBy(*partition_by, "customer_id")
        .agg(*pivot_aggs)
        .withColumn("customer_segment", _segment_column())
    )


def rfm_segmentation(
    orders: DataFrame, as_of: date = CALENDAR_END, buyers: DataFrame | None = None
) -> DataFrame:
    """Score and segment every buyer, including those missing from the customer dimension.

    Recency is relative to ``as_of`` and is negative for customers who ordered after it.
    For ``buyers``, see :func:`compute_rfm_measures`.
    """
    return _add_rfm_scores(compute_rfm_measures(orders, as_of, buyers)).select(
        "customer_id",
        "recency",
        "frequency",
        cents_to_amount("cents").alias("monetary"),
        *_SCORE_SPECS,
        concat_ws("", *_SCORE_SPECS).alias("rfm_code"),
        "customer_segment",
    )


def rfm_revenue_concentration(segmentation: DataFrame) -> DataFrame:
    """Compute each segment's share of customers and revenue from :func:`rfm_segmentation`."""
    segment_totals = segmentation.groupBy("customer_segment").agg(
        F.sum(to_cents("monetary")).alias("cents"), count("*").alias("customers")
    )
    return segment_totals.select(
        "customer_segment",
        cents_to_amount("cents").alias("segment_revenue"),
        "customers",
        rounded_percent("customers", grand_total("customers")).alias(
            "customer_segment_pct"
        ),
        rounded_percent("cents", grand_total("cents")).alias("revenue_pct"),
    )


def compute_rfm_segment_migration(
    orders: DataFrame,
    from_date: date = date(2022, 12, 31),
    to_date: date = CALENDAR_END,
) -> DataFrame:
    """Count customers and sum their spend for each segment transition between two dates.

    Each snapshot is scored using only orders on or before its date. Customers who first ordered
    between the two dates have a null ``from_segment``.
    """
    order_date = col("transaction_date")
    snapshots = [
        struct(
            lit(is_later).alias("is_later"),
            *_rfm_aggregates(as_of, order_date <= as_of),
        )
        for is_later, as_of in ((False, from_date), (True, to_date))
    ]
    measures = (
        orders.filter(order_date <= to_date)
        .groupBy("customer_id")
        .agg(array(*snapshots).alias("snapshots"))
        .select("customer_id", inline("snapshots"))
        .filter(col("frequency") > 0)
    )
    is_later = col("is_later")
    segment = col("customer_segment")
    cents = col("cents")
    transitions = (
        _add_rfm_scores(measures, ["is_later"])
        .groupBy("customer_id")
        .agg(
            F.max(when(~is_later, segment)).alias("from_segment"),
            F.max(when(is_later, segment)).alias("to_segment"),
            F.sum(when(is_later, cents).otherwise(-cents)).alias("cents"),
        )
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        count("*").alias("customers"),
        cents_to_amount(F.sum("cents")).alias("revenue_between"),
    )


def compute_approx_rfm_scores(
    orders: DataFrame, as_of: date = CALENDAR_END, accuracy: int = 2000
) -> DataFrame:
    """Score buyers using approximate quintile cutoffs, avoiding a global sort.

    Unlike exact quintiles, this gives equal measure values the same score. The relative rank
    error of each cutoff is at most ``1 / accuracy``.
    """
    measures = materialize(
        compute_rfm_measures(orders.filter(col("customer_id").isNotNull()), as_of)
    )
    signed_measures = {
        score: col(measure) * sign for score, (measure, sign) in _SCORE_SPECS.items()
    }
    percentiles = [i / QUINTILES for i in range(1, QUINTILES)]
    cutoffs = measures.agg(
        *(
            percentile_approx(value, percentiles, accuracy).alias(score)
            for score, value in signed_measures.items()
        )
    ).first()
    scores = {
        score: sum(
            ((value > cutoff).cast("int") for cutoff in cutoffs[score] or ()), lit(1)
        )
        for score, value in signed_measures.items()
    }
    return measures.select(
        "customer_id",
        "recency",
        "frequency",
        cents_to_amount("cents").alias("monetary"),
        *(value.cast("bigint").alias(score) for score, value in scores.items()),
    ).withColumn("customer_segment", _segment_column())
