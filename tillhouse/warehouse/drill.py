"""A recovery drill, to show on a given file system that a stopped refresh resumes cleanly."""

import logging
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tillhouse.entities import Entity
from tillhouse.sources.landing import Landing
from tillhouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


class PlannedStop(Exception):
    """Ends a run on purpose, after it has written rows and before it has recorded that."""


def refresh_until_failure(
    spark: SparkSession, landing: Landing, location: str, run_time: datetime, layer: str
) -> None:
    """Start a refresh and stop each feed at its first write to ``bronze`` or ``silver``."""

    def stop(written: str, entity: Entity) -> None:
        if written == layer:
            raise PlannedStop(f"after writing {layer} {entity.name} rows")

    try:
        Warehouse(spark, location, after_write=stop).refresh(
            landing, run_time, database=None
        )
    except (PlannedStop, StreamingQueryException) as error:
        # A stream hands on its handler's exception as text.
        if PlannedStop.__name__ not in f"{error!r} {error}":
            raise
        logger.info("Stopped the refresh after its %s writes, as planned.", layer)


def refresh_with_injected_failures(
    spark: SparkSession, landing: Landing, location: str, run_time: datetime
) -> None:
    """Stop a refresh in bronze and then in silver, let it finish, and run it once more.

    Every start knows only what is stored under ``location``. The tables must end up as one
    unbroken run would leave them.
    """
    for layer in ("bronze", "silver"):
        refresh_until_failure(spark, landing, location, run_time, layer)
    for _ in range(2):
        Warehouse(spark, location).refresh(landing, run_time, database=None)
