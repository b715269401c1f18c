"""Data quality violation counts and failing rows. Covers all bronze rows, even superseded ones."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.entities import CUSTOMER, LINEAGE_FIELDS, PRODUCT, Entity
from tillhouse.functions.cleansing import OTHER_GENDER, UNKNOWN_TYPE
from tillhouse.functions.money import percent
from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup
from tillhouse.warehouse.silver import (
    is_valid,
    get_cleansing_rules,
    get_validation_rules,
)


def _changed_by_cleaning(entity: Entity) -> dict[str, Column]:
    return {
        name: ~cleaned.eqNullSafe(col(name))
        for name, cleaned in get_cleansing_rules(entity).items()
    }


def rule_violations(entity: Entity) -> dict[str, Column]:
    """Return a violation predicate per rule, based on silver's validation and cleansing rules."""
    violations = {
        reason: ~passes for reason, passes in get_validation_rules(entity).items()
    }
    cleaned = get_cleansing_rules(entity)
    changed = _changed_by_cleaning(entity)
    if entity is CUSTOMER:
        violations["unknown_type"] = cleaned["customer_type"] == UNKNOWN_TYPE
        violations["other_gender"] = cleaned["gender"] == OTHER_GENDER
        violations["bad_age"] = cleaned["age"].isNull()
        violations["bad_purchases"] = changed["total_purchases"]
    if entity is PRODUCT:
        violations["null_id"] = col(entity.key).isNull()
        violations["negative_price"] = changed["price"]
        violations["bad_stock"] = changed["stock_quantity"]
        violations["bad_rating"] = changed["rating"]
    return violations


def audit_quality_rules(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the violations of each rule in one scan. A row can violate several rules."""
    rule_counts = [
        struct(lit(rule).alias("rule_name"), count_if(is_violation).alias("rows_hit"))
        for rule, is_violation in rule_violations(entity).items()
    ]
    counts_df = bronze_df.agg(
        count("*").alias("rows_checked"), array(*rule_counts).alias("hits")
    )
    return counts_df.select("rows_checked", inline("hits")).select(
        lit(entity.name).alias("entity"),
        "rule_name",
        "rows_checked",
        "rows_hit",
        percent("rows_hit", "rows_checked").alias("hit_pct"),
    )


def customer_quality_by_country(bronze_customers_df: DataFrame) -> DataFrame:
    """Count the rows that silver excludes, cleanses or leaves unchanged, by raw country value."""
    is_valid_row = is_valid(CUSTOMER)
    changed = _changed_by_cleaning(CUSTOMER)
    return bronze_customers_df.groupBy("country").agg(
        count("*").alias("total_rows"),
        count_if(~is_valid_row).alias("excluded_rows"),
        count_if(is_valid_row & changed["customer_type"]).alias("type_repairs"),
        count_if(is_valid_row & changed["gender"]).alias("gender_repairs"),
        count_if(is_valid_row & changed["age"]).alias("age_repairs"),
        count_if(is_valid_row & changed["total_purchases"]).alias("purchases_repairs"),
        count_if(is_valid_row & ~reduce(or_, changed.values())).alias("clean_rows"),
    )


def find_excluded_rows(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return invalid rows with their reason, lineage and whether their key still reached silver."""
    keyed_df = bronze_df.withColumn("record_key", col(entity.key).cast("string"))
    is_valid_row = is_valid(entity)
    reason = coalesce(
        *(when(~passes, name) for name, passes in get_validation_rules(entity).items())
    )
    # Excluded rows are rare, so filter the valid rows to the excluded keys before deduplicating.
    excluded_df = materialize(keyed_df.filter(~is_valid_row))
    excluded_keys_df = materialize(excluded_df.select("record_key").distinct())
    in_silver_df = lookup(
        keyed_df.filter(is_valid_row), excluded_keys_df, "record_key", "left_semi"
    )
    in_silver_df = in_silver_df.select(
        "record_key", lit(True).alias("key_in_silver")
    ).distinct()
    return lookup(excluded_df, in_silver_df, "record_key", "left").select(
        lit(entity.name).alias("entity"),
        "record_key",
        reason.alias("reason"),
        col("key_in_silver").isNotNull().alias("key_in_silver"),
        *LINEAGE_FIELDS,
    )
