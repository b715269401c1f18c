"""Silver layer: bronze records cleansed and deduplicated to the latest row per business key."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tillhouse.entities import CUSTOMER, LAST_UPDATED, ORDER, PRODUCT, Entity
from tillhouse.functions import cleansing
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.latest import get_latest_records

Rule = Callable[[Column], Column]

# Per entity: rejection reason -> (column name, predicate that valid rows satisfy).
_VALIDATION_RULES: dict[Entity, dict[str, tuple[str, Rule]]] = {
    CUSTOMER: {
        "null_id": ("customer_id", isnotnull),
        "null_email": ("email", isnotnull),
    },
    PRODUCT: {},
    ORDER: {
        "null_id": ("transaction_id", isnotnull),
        "bad_amount": ("total_amount", cleansing.is_positive_amount),
    },
}

_CLEANSING_RULES: dict[Entity, dict[str, Rule]] = {
    CUSTOMER: {
        "customer_type": cleansing.standardize_customer_type,
        "gender": cleansing.standardize_gender,
        "age": cleansing.validate_age,
        "total_purchases": cleansing.floor_count,
    },
    PRODUCT: {
        "price": cleansing.floor_price,
        "stock_quantity": cleansing.floor_count,
        "rating": cleansing.validate_rating,
    },
    ORDER: {},
}


def get_validation_rules(entity: Entity) -> dict[str, Column]:
    """Return the entity's validation predicates, keyed by rejection reason."""
    return {
        reason: rule(col(name))
        for reason, (name, rule) in _VALIDATION_RULES[entity].items()
    }


def is_valid(entity: Entity) -> Column:
    """Return a non-null boolean column that is true for rows passing all validation rules."""
    return reduce(and_, get_validation_rules(entity).values(), lit(True))


def get_cleansing_rules(entity: Entity) -> dict[str, Column]:
    """Return the entity's cleansing expressions, keyed by column name."""
    return {name: rule(col(name)) for name, rule in _CLEANSING_RULES[entity].items()}


def clean(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Drop invalid rows and apply the cleansing rules. Columns without a rule are unchanged."""
    return bronze_df.filter(is_valid(entity)).withColumns(get_cleansing_rules(entity))


def get_latest_valid_records(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest valid record per non-null key, cleansed and with its lineage columns.

    Validation runs before deduplication, so a zero-amount correction does not supersede the
    earlier order.
    """
    valid_df = bronze_df.filter(is_valid(entity) & col(entity.key).isNotNull())
    return get_latest_records(valid_df, entity.key).withColumns(
        get_cleansing_rules(entity)
    )


def build_merge_source(
    bronze_df: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    """Build the rows to upsert into silver, with ``run_time`` as their last-updated timestamp.

    Valid rows with a null key, which only occur for products, are written without deduplication.
    """
    df = get_latest_valid_records(bronze_df, entity)
    if "null_id" not in _VALIDATION_RULES[entity]:
        df = df.unionByName(clean(bronze_df.filter(col(entity.key).isNull()), entity))
    return df.select(
        *entity.silver_columns, timestamp_literal(run_time).alias(LAST_UPDATED)
    )


def get_merge_message_template(entity: Entity) -> str:
    """Return the merge monitoring message, with placeholders for the insert and update counts."""
    return f"{entity.merge_notice} Inserted: %s, Updated: %s"
