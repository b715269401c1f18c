"""Read-only inspection of landing files. No file is loaded or marked as loaded."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    get,
    json_object_keys,
    length,
    lit,
    lower,
    to_json,
    when,
    zeroifnull,
)

from tillhouse.entities import Entity
from tillhouse.operators.frames import create_literal_df, spread, union_all
from tillhouse.sources.landing import has_prefix, is_loadable
from tillhouse.sources.records import (
    extract_csv_records,
    parse_csv_value,
    extract_json_records,
    parquet_record_to_json,
    split_csv_line,
)

PREVIEW_CSV_FIELDS = 6
_PREVIEW_FIELDS = {
    "entity": "string",
    "file_name": "string",
    "record_number": "bigint",
    "record": "string",
}


def build_inventory(
    landing_df: DataFrame, loaded_files: DataFrame, entity: Entity
) -> DataFrame:
    """List each landing file with its size and status: ``ignored``, ``loaded`` or ``pending``.

    The size unit depends on the format: lines for CSV, bytes for JSON, records for Parquet.
    """
    size = F.sum(length("content")) if entity.file_format == "json" else count("*")
    file_sizes = landing_df.groupBy("file_name").agg(
        zeroifnull(size).alias("file_size")
    )
    loaded_df = loaded_files.withColumn("loaded", lit(True))
    return file_sizes.join(loaded_df, "file_name", "left").select(
        lit(entity.name).alias("entity"),
        "file_name",
        "file_size",
        _file_status(is_loadable(entity)),
    )


def build_folder_inventory(
    files: DataFrame, loaded_files: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Like :func:`build_inventory`, but for a full landing folder listing, with sizes in ``bytes``.

    ``entity`` is null for files that match no feed prefix.
    """
    entity_name = coalesce(
        *(when(has_prefix(entity), entity.name) for entity in loaded_files)
    )
    loadable = array_max(array(*map(is_loadable, loaded_files)))
    loaded_df = union_all(
        df.filter(is_loadable(entity)) for entity, df in loaded_files.items()
    )
    return files.join(
        loaded_df.withColumn("loaded", lit(True)), "file_name", "left"
    ).select(entity_name.alias("entity"), "file_name", "bytes", _file_status(loadable))


def _file_status(loadable: Column) -> Column:
    status = (
        when(~loadable, "ignored").when(col("loaded"), "loaded").otherwise("pending")
    )
    return status.alias("status")


def preview_records(
    landing_df: DataFrame, entity: Entity, limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` arbitrary records under the entity's prefix as raw, unvalidated JSON."""
    landing_df = landing_df.filter(has_prefix(entity))
    if entity.file_format == "csv":
        fields = [
            parse_csv_value(get(split_csv_line(), index))
            for index in range(PREVIEW_CSV_FIELDS)
        ]
        lines = extract_csv_records(landing_df).filter(col("line_text").isNotNull())
        records = lines.withColumn("record", to_json(array(*fields)))
    elif entity.file_format == "json":
        records = extract_json_records(landing_df).filter(
            col("record_number").isNotNull()
        )
    else:
        records = landing_df.withColumn("record", parquet_record_to_json(entity))
    # take() scans input splits incrementally; a limit inside the query plan would open them all.
    preview_rows = (
        records.withColumn("entity", lit(entity.name))
        .select(*_PREVIEW_FIELDS)
        .take(limit)
    )
    return create_literal_df(landing_df.sparkSession, preview_rows, _PREVIEW_FIELDS)


def _check_csv_layout(lines: DataFrame, entity: Entity) -> DataFrame:
    is_header = col("line_number") == 1
    expected_count = len(entity.fields)
    field_count = when(
        col("line_text").isNotNull(), F.size(split_csv_line())
    ).otherwise(0)
    return lines.select(
        "file_name",
        (is_header & (lower("line_text") == ",".join(entity.fields))).alias(
            "layout_ok"
        ),
        (~is_header).alias("is_record"),
        (field_count < expected_count).alias("is_short"),
        (field_count > expected_count).alias("is_wide"),
    )


def _check_json_layout(files: DataFrame, entity: Entity) -> DataFrame:
    is_object = col("is_object")
    expected_fields = lit(list(entity.fields))
    return (
        extract_json_records(spread(files, "file_name"))
        .withColumn("names", when(is_object, json_object_keys("record")))
        .select(
            "file_name",
            col("well_formed").alias("layout_ok"),
            col("record_number").isNotNull().alias("is_record"),
            (~is_object | (F.size(array_except(expected_fields, "names")) > 0)).alias(
                "is_short"
            ),
            (F.size(array_except("names", expected_fields)) > 0).alias("is_wide"),
        )
    )


def check_schema(landing_df: DataFrame, entity: Entity) -> DataFrame:
    """Check that each loadable CSV or JSON file has the expected columns. Values are not validated.

    ``layout_ok`` indicates a valid CSV header or well-formed JSON. Short records have missing
    fields and wide records have extra fields.
    """
    check_layout = {"csv": _check_csv_layout, "json": _check_json_layout}[
        entity.file_format
    ]
    is_record = col("is_record")
    return (
        check_layout(landing_df.filter(is_loadable(entity)), entity)
        .groupBy(lit(entity.name).alias("entity"), "file_name")
        .agg(
            (count_if("layout_ok") > 0).alias("layout_ok"),
            count_if(is_record).alias("records"),
            count_if(is_record & col("is_short")).alias("short_records"),
            count_if(is_record & col("is_wide")).alias("wide_records"),
        )
    )
