"""Load status and row counts for each landed file in a refresh, derived from the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when, zeroifnull

from tillhouse.entities import ENTITIES, LAST_UPDATED, Entity
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.frames import union_all
from tillhouse.sources.inspection import build_folder_inventory
from tillhouse.sources.landing import LandingFolder
from tillhouse.warehouse.silver import clean, get_latest_valid_records
from tillhouse.warehouse.store import Warehouse

_COUNT_COLUMNS = ("rows_loaded", "rows_rejected", "silver_rows")


def audit_landed_files(
    warehouse: Warehouse, landing: LandingFolder, run_time: datetime
) -> DataFrame:
    """Return each landed file's ``status`` and row counts for the run at ``run_time``.

    The status is ``ignored``, ``already_loaded`` (by another run), ``bad_file``, ``loaded`` or, for
    a file that arrived later, ``pending``. ``silver_rows`` counts the run's rows that are still
    current in silver.
    """
    events_df = union_all(
        _get_file_events(warehouse, entity, run_time) for entity in ENTITIES
    )
    event_counts_df = events_df.groupBy("file_name").agg(
        *(
            count_if(col("event") == name).alias(name)
            for name in ("taken", "bad", *_COUNT_COLUMNS)
        )
    )
    status = (
        when(col("status") != "loaded", col("status"))
        .when(col("bad") > 0, "bad_file")
        .when(col("taken") > 0, "loaded")
        .otherwise("already_loaded")
    )
    files_df = build_folder_inventory(
        landing.files(), {e: warehouse.bronze(e).files() for e in ENTITIES}
    )
    return files_df.join(event_counts_df, "file_name", "left").select(
        "file_name",
        status.alias("status"),
        *(zeroifnull(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _get_file_events(
    warehouse: Warehouse, entity: Entity, run_time: datetime
) -> DataFrame:
    bronze = warehouse.bronze(entity)
    run_ts = timestamp_literal(run_time)
    in_run = col("ingestion_timestamp") == run_ts
    is_bad_file = col("reason") == "bad_file"
    loaded_df = bronze.appended().filter(in_run)
    rejects_df = bronze.rejects().filter(in_run)
    silver_df = warehouse.silver(entity).read().filter(col(LAST_UPDATED) == run_ts)
    current_df = get_latest_valid_records(loaded_df, entity).join(
        silver_df.select(entity.key), entity.key, "left_semi"
    )
    event_dfs = {
        "taken": bronze.files(run_time).toDF("source_file_name"),
        "bad": rejects_df.filter(is_bad_file),
        "rows_loaded": loaded_df,
        "rows_rejected": rejects_df.filter(~is_bad_file),
        "silver_rows": current_df.unionByName(
            clean(loaded_df, entity).filter(isnull(entity.key))
        ),
    }
    return union_all(
        df.select(col("source_file_name").alias("file_name"), lit(event).alias("event"))
        for event, df in event_dfs.items()
    )
