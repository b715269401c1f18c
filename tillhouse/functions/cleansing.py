"""Data quality rules applied between bronze and silver.

Invalid attributes are replaced and their rows retained. A row is filtered out only if it has no
key, has no contact details or is not a valid sale. Filtered rows remain in bronze.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, trim, upper, when

# Canonical values mapped to the uppercase aliases used by the sources.
CUSTOMER_TYPES = {
    "Regular": ("REGULAR", "REG", "R"),
    "Premium": ("PREMIUM", "PREM", "P"),
}
UNKNOWN_TYPE = "Unknown"
GENDERS = {"Male": ("M", "MALE"), "Female": ("F", "FEMALE")}
OTHER_GENDER = "Other"

# Valid ranges (inclusive).
AGE_RANGE = (18, 120)
RATING_RANGE = (0, 5)


def _standardize(
    text: Column, vocabulary: dict[str, tuple[str, ...]], fallback: str
) -> Column:
    normalized = upper(trim(text))
    matches = [
        when(normalized.isin(*aliases), term) for term, aliases in vocabulary.items()
    ]
    return coalesce(*matches, lit(fallback))


def standardize_customer_type(customer_type: Column) -> Column:
    """Map to Regular or Premium, ignoring case and surrounding spaces; default to Unknown."""
    return _standardize(customer_type, CUSTOMER_TYPES, UNKNOWN_TYPE)


def standardize_gender(gender: Column) -> Column:
    """Map to Male or Female, ignoring case and surrounding spaces; default to Other."""
    return _standardize(gender, GENDERS, OTHER_GENDER)


def validate_age(age: Column, limits: tuple[int, int] = AGE_RANGE) -> Column:
    """Replace out-of-range ages with null."""
    return when(age.between(*limits), age)


def validate_rating(
    rating: Column, limits: tuple[float, float] = RATING_RANGE
) -> Column:
    """Replace null or out-of-range ratings with 0 rather than clamping them."""
    return when(rating.between(*limits), rating).otherwise(0.0)


def floor_count(count: Column) -> Column:
    """Replace a negative or null purchase or stock count with 0."""
    return greatest(count, lit(0))


def floor_price(price: Column) -> Column:
    """Replace negative prices with 0, preserving nulls."""
    return when(price < 0, 0.0).otherwise(price)


def is_positive_amount(amount: Column) -> Column:
    """Check whether an amount is finite and positive. Spark orders NaN above infinity."""
    return amount.isNotNull() & (amount > 0) & (amount < float("inf"))
