"""Orchestrate warehouse refreshes from the landing zone through bronze, silver and gold."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMER, ENTITIES, ORDER, PRODUCT, Entity
from tillhouse.functions.dates import utc_now
from tillhouse.operators.frames import create_literal_df
from tillhouse.session import run_in_parallel
from tillhouse.sources.landing import Landing
from tillhouse.streaming.feed import consume_available
from tillhouse.warehouse.bronze import BronzeTable
from tillhouse.warehouse.catalog import publish_views
from tillhouse.warehouse.folders import NumberedFolders
from tillhouse.warehouse.gold import (
    CALENDAR_END,
    CALENDAR_TABLE_NAME,
    CALENDAR_START,
    StarSchema,
    build_dim_date,
    gold_columns,
    build_gold_table,
)
from tillhouse.warehouse.silver import build_merge_source, get_merge_message_template
from tillhouse.warehouse.snapshots import SnapshotTable
from tillhouse.warehouse.tables import KeyedTable

logger = logging.getLogger(__name__)

GOLD_DATABASE = "gold"
_REPORT_FIELDS = {
    "entity": "string",
    "rows_loaded": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "silver_rows": "bigint",
    "message": "string",
}


@dataclass(frozen=True)
class MergeReport:
    """Metrics for one silver merge run. Rows rewritten with identical values count as updated."""

    inserted: int
    updated: int
    silver_rows: int
    message: str


@dataclass(frozen=True)
class WarehouseSettings:
    """Persisted warehouse configuration. Dates are ISO 8601 strings.

    ``rfm_date`` is the as-of date for recency in the RFM marts. If ``buckets`` is set, silver is
    bucketed by key; one bucket per 20 million orders yields files of a few hundred megabytes.
    """

    calendar_start: str = CALENDAR_START.isoformat()
    calendar_end: str = CALENDAR_END.isoformat()
    rfm_date: str = CALENDAR_END.isoformat()
    buckets: int = 0

    def __post_init__(self):
        date.fromisoformat(self.rfm_date)
        if date.fromisoformat(self.calendar_end) < date.fromisoformat(
            self.calendar_start
        ):
            raise ValueError("The calendar must not end before it starts.")


class Warehouse:
    """The bronze, silver and gold layers and each feed's checkpoint, under one location.

    Tables are created on first write. Every step is safe to interrupt and retry. The
    ``after_write`` hook is called with the layer and entity after rows are written but before
    progress is committed, for monitoring and fault injection.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        after_write: Callable[[str, Entity], None] = lambda layer, entity: None,
    ):
        self.spark = spark
        self.location = location
        self.marts_location = f"{location}/marts"
        self._after_write = after_write
        self._settings = NumberedFolders(spark, f"{location}/settings")

    def settings(self) -> WarehouseSettings:
        """Return the latest persisted settings, or the defaults if there are none."""
        count = self._settings.count()
        return (
            WarehouseSettings(**self._settings.summary(count - 1))
            if count
            else WarehouseSettings()
        )

    def configure(self, **overrides: str | int) -> None:
        """Update :class:`WarehouseSettings` fields and persist them for subsequent runs."""
        new_settings = replace(self.settings(), **overrides)
        if new_settings != self.settings():
            with self._settings.writing(self._settings.count()) as (_, summary):
                summary.update(asdict(new_settings))

    def bronze(self, entity: Entity) -> BronzeTable:
        """Return the entity's bronze table, with its raw rows, quarantine and change feed."""
        return BronzeTable(self.spark, self._path("bronze", entity), entity)

    def silver(self, entity: Entity) -> KeyedTable:
        """Return the entity's silver table of cleansed, current records."""
        path = self._path("silver", entity)
        buckets = self.settings().buckets
        return KeyedTable(
            self.spark, path, entity.silver_fields, [entity.key], buckets=buckets
        )

    def gold(self, entity: Entity, batch_id: int | None = None) -> DataFrame:
        """Return the entity's dimension or fact table as of ``batch_id`` (default: latest)."""
        return build_gold_table(self.silver(entity).read(batch_id), entity)

    def state(self) -> dict[str, int]:
        """Return the latest merged batch ID for each entity."""
        return {
            entity.name: self.silver(entity).batch_count() - 1 for entity in ENTITIES
        }

    def star(self, state: dict[str, int] | None = None) -> StarSchema:
        """Return the star schema pinned to a :meth:`state` (default: current)."""
        state = state or self.state()
        tables = (
            self.gold(entity, state[entity.name])
            for entity in (ORDER, CUSTOMER, PRODUCT)
        )
        return StarSchema(*tables, self._calendar().read())

    def plain_tables(self, state: dict[str, int]) -> list[str]:
        """List the :meth:`star` tables stored as a single Parquet folder with no delta layers."""
        tables = {"orders": ORDER, "customers": CUSTOMER, "products": PRODUCT}
        versions = {
            name: self.silver(e).version(state[e.name]) for name, e in tables.items()
        }
        return [name for name in tables if len(versions[name].layers) == 1] + [
            "calendar"
        ]

    def adopt(
        self, history_path: str, entity: Entity, run_time: datetime | None = None
    ) -> None:
        """Bootstrap from an existing bronze table, read in place, and merge it into silver."""
        self.bronze(entity).adopt(history_path)
        if self.bronze(entity).load_count() == 1:
            self.merge(entity, run_time)

    def load(
        self, landing: Landing, entity: Entity, run_time: datetime | None = None
    ) -> int:
        """Ingest new landing zone files into bronze and return the number of rows loaded."""
        bronze = self.bronze(entity)
        run_time = run_time or utc_now()
        first_load_id = bronze.load_count()
        callback = partial(self._after_write, "bronze", entity)
        for delivery in landing.deliveries(entity, bronze.files()):
            delivery.hand_to(
                partial(bronze.load, run_time=run_time, after_write=callback)
            )
        rows_loaded = bronze.rows_loaded(first_load_id)
        logger.info("Loaded %d %s rows.", rows_loaded, entity.name)
        return rows_loaded

    def merge(self, entity: Entity, run_time: datetime | None = None) -> MergeReport:
        """Clean the bronze rows appended since the last merge and upsert them into silver."""
        silver, run_time = self.silver(entity), run_time or utc_now()
        versions = []

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            versions.append(
                silver.merge(build_merge_source(batch_df, entity, run_time), batch_id)
            )
            self._after_write("silver", entity)

        consume_available(
            self.bronze(entity).stream(),
            self._checkpoint("silver", entity),
            merge_batch,
        )
        inserted = sum(version.inserted for version in versions)
        updated = sum(version.updated for version in versions)
        message = get_merge_message_template(entity) % (inserted, updated)
        logger.info(message)
        return MergeReport(inserted, updated, silver.version().rows, message)

    def publish(
        self, entities: Sequence[Entity] = ENTITIES, database: str = GOLD_DATABASE
    ) -> None:
        """Create or replace the gold catalog views over the latest silver versions."""
        views = {e.gold_name: self.silver(e).as_sql(gold_columns(e)) for e in entities}
        publish_views(self.spark, database, f"{self.location}/catalog", views)
        if ORDER in entities:
            self._calendar().publish(database)

    def refresh(
        self,
        landing: Landing,
        run_time: datetime | None = None,
        entities: Sequence[Entity] = ENTITIES,
        database: str | None = GOLD_DATABASE,
    ) -> DataFrame:
        """Load, merge and publish, returning one row of metrics per entity.

        Feeds run in parallel because orders do not depend on their customers or products being
        loaded first. If a feed fails, the others are published before its error is raised.
        Publishing is skipped when ``database`` is None.
        """
        run_time, completed = run_time or utc_now(), []

        def refresh_feed(entity: Entity) -> tuple:
            rows_loaded = self.load(landing, entity, run_time)
            report = self.merge(entity, run_time)
            completed.append(entity)
            return (entity.name, rows_loaded, *asdict(report).values())

        try:
            report_rows = run_in_parallel(self.spark, refresh_feed, entities)
        finally:
            if database:
                self.publish(completed, database)
        return create_literal_df(self.spark, report_rows, _REPORT_FIELDS)

    def _calendar(self) -> SnapshotTable:
        settings = self.settings()
        path = f"{self.location}/gold/{CALENDAR_TABLE_NAME}"
        date_range = {"start": settings.calendar_start, "end": settings.calendar_end}
        calendar = SnapshotTable(self.spark, path, CALENDAR_TABLE_NAME)
        if calendar.origin() != date_range:
            start, end = map(date.fromisoformat, date_range.values())
            with calendar.writing(**date_range) as write_table:
                write_table(
                    CALENDAR_TABLE_NAME,
                    build_dim_date(self.spark, start, (end - start).days + 1),
                )
        return calendar

    def _path(self, layer: str, entity: Entity) -> str:
        return f"{self.location}/{layer}/{entity.name}"

    def _checkpoint(self, layer: str, entity: Entity) -> str:
        # A checkpoint is only valid for its table, so colocate them to be moved or reset together.
        return f"{self._path(layer, entity)}/checkpoint"


def read_published_star(
    spark: SparkSession, database: str = GOLD_DATABASE
) -> StarSchema:
    """Read the star schema from the published catalog views."""
    names = (
        ORDER.gold_name,
        CUSTOMER.gold_name,
        PRODUCT.gold_name,
        CALENDAR_TABLE_NAME,
    )
    return StarSchema(*(spark.table(f"{database}.{name}") for name in names))
