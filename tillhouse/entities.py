"""Definitions of the retailer's three source feeds and their schemas in each layer."""

from dataclasses import dataclass

# Lineage metadata for each bronze row.
LINEAGE_FIELDS = {
    "source_file_name": "string",
    "source_file_row_number": "bigint",
    "ingestion_timestamp": "timestamp_ntz",
}
# Sorting ascending by these columns puts the latest row last.
LOAD_ORDER = ("ingestion_timestamp", "source_file_name", "source_file_row_number")
LAST_UPDATED = "last_updated_timestamp"


def to_ddl(fields: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True, eq=False)
class Entity:
    """A source feed's business key, schema, file location and file format.

    ``merge_notice`` is the prefix of the merge status message; monitoring matches on its wording.
    """

    name: str
    key: str
    fields: dict[str, str]
    prefix: str
    file_format: str
    silver_columns: tuple[str, ...]
    gold_name: str
    gold_columns: tuple[str, ...]
    merge_notice: str

    @property
    def extension(self) -> str:
        return f".{self.file_format}"

    @property
    def bronze_fields(self) -> dict[str, str]:
        return self.fields | LINEAGE_FIELDS

    @property
    def silver_fields(self) -> dict[str, str]:
        business_fields = {name: self.fields[name] for name in self.silver_columns}
        return business_fields | {LAST_UPDATED: "timestamp_ntz"}


_CUSTOMER_FIELDS = {
    "customer_id": "bigint",
    "name": "string",
    "email": "string",
    "country": "string",
    "customer_type": "string",
    "registration_date": "date",
    "age": "bigint",
    "gender": "string",
    "total_purchases": "bigint",
}
CUSTOMER = Entity(
    name="customer",
    key="customer_id",
    fields=_CUSTOMER_FIELDS,
    prefix="Customer/",
    file_format="csv",
    silver_columns=tuple(_CUSTOMER_FIELDS),
    gold_name="dim_customer",
    gold_columns=tuple(_CUSTOMER_FIELDS),
    merge_notice="Customer merge completed.",
)

_PRODUCT_FIELDS = {
    "product_id": "bigint",
    "name": "string",
    "category": "string",
    "brand": "string",
    "price": "double",
    "stock_quantity": "bigint",
    "rating": "double",
    "is_active": "boolean",
}
PRODUCT = Entity(
    name="product",
    key="product_id",
    fields=_PRODUCT_FIELDS,
    prefix="Product/",
    file_format="json",
    silver_columns=tuple(_PRODUCT_FIELDS),
    gold_name="dim_product",
    gold_columns=(
        "product_id",
        "name",
        "category",
        "price",
        "brand",
        "stock_quantity",
        "rating",
        "is_active",
    ),
    merge_notice="Products processed.",
)

ORDER = Entity(
    name="order",
    key="transaction_id",
    fields={
        "customer_id": "bigint",
        "payment_method": "string",
        "product_id": "bigint",
        "quantity": "bigint",
        "store_type": "string",
        "total_amount": "double",
        "transaction_date": "date",
        "transaction_id": "string",
    },
    prefix="Order/",
    file_format="parquet",
    silver_columns=(
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "store_type",
        "total_amount",
        "transaction_date",
        "payment_method",
    ),
    gold_name="fact_orders",
    gold_columns=(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "product_id",
        "quantity",
        "store_type",
        "payment_method",
        "total_amount",
    ),
    merge_notice="Orders processed.",
)

ENTITIES = (CUSTOMER, PRODUCT, ORDER)
