"""Parse landed CSV lines, JSON files and Parquet records into typed rows or rejects.

The input schema is the same whether it comes from files or tables:

- CSV: ``file_name``, ``line_number`` (1-based; line 1 is the header), ``line_text``
- JSON: ``file_name``, ``content`` (the file's bytes)
- Parquet: ``file_name``, ``record_number`` (1-based) and the entity's fields, of any type
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.entities import Entity, to_ddl
from tillhouse.functions.parsing import convert_type
from tillhouse.operators.frames import spread

# Values the customer system uses to represent null.
CSV_NULL_TOKENS = ("NULL", "null", "")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Captures the text before the next number that is too long for Spark's parser, then that number.
_OVERLONG_NUMBER_PATTERN = (
    rf'\G((?:{_JSON_STRING_PATTERN}|[^"0-9-]++|[0-9-][0-9eE.+-]{{0,900}}+(?![0-9eE.+-]))*+)'
    rf"({_JSON_NUMBER_PATTERN})(?=\s*[,\]}}])"
)


def split_csv_line(line: Column | str = "line_text") -> Column:
    """Split a CSV line into fields. The feed has no quoting, so every comma is a delimiter."""
    return split(line, ",")


def parse_csv_value(field: Column) -> Column:
    """Convert CSV null tokens to null, leaving other values unchanged."""
    return when(~field.isin(*CSV_NULL_TOKENS), field)


def extract_csv_records(lines: DataFrame) -> DataFrame:
    """Drop header lines and add a 1-based ``record_number``."""
    numbered_df = lines.withColumn("record_number", col("line_number") - 1)
    return numbered_df.filter(col("line_number") != 1)


def _parse_json_array(text: Column) -> Column:
    return from_json(text, "array<string>", _STRICT_JSON)


def _quote_overlong_numbers(text: Column) -> Column:
    """Quote overlong numbers so that each invalidates at most its record, not the whole file."""
    quoted = regexp_replace(text, _OVERLONG_NUMBER_PATTERN, '$1"$2"')
    return when(text.rlike("[0-9]{256}"), quoted).otherwise(text)


def extract_json_records(files: DataFrame) -> DataFrame:
    """Explode each file's top-level array into rows; a top-level object counts as one element.

    The columns are ``file_name``, ``well_formed``, ``record_number``, ``is_object`` and
    ``record``, the element as JSON text. An empty array produces one row with a null record number,
    as does a malformed file, whose full text becomes the record. Elements are kept as strings so
    that an invalid one cannot fail the rest of the array, as it would under a typed schema.
    """
    text = col("text")
    # Spark's parser ignores trailing content after the first value. Wrap the text in an array
    # ending with a sentinel, which is the second element only if the text is exactly one value.
    sentinel = F.hex(xxhash64(text))
    wrapped = _parse_json_array(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    value = when(get("framed", 1) == sentinel, get("framed", 0))
    json_array = when(text.rlike(r"\A\s*\["), value).when(
        text.rlike(r"\A\s*\{"), concat(lit("["), value, lit("]"))
    )
    # Parsing strips the quotes from a string element, so it could be mistaken for an object.
    # Parse a copy with all strings emptied to determine each element's JSON type.
    masked_elements = _parse_json_array(
        regexp_replace("array", _JSON_STRING_PATTERN, '""')
    )
    elements_df = (
        files.withColumn("text", make_valid_utf8(col("content").cast("string")))
        .withColumn("text", _quote_overlong_numbers(text))
        .withColumn("framed", wrapped)
        .withColumn("array", json_array)
        .select(
            "file_name",
            col("array").isNotNull().alias("well_formed"),
            when(col("array").isNull(), text).alias("unreadable"),
            arrays_zip(_parse_json_array(col("array")), masked_elements)
            .cast("array<struct<text: string, shape: string>>")
            .alias("elements"),
        )
        .select("*", posexplode_outer("elements").alias("index", "element"))
    )
    element = col("element.text")
    masked_element = col("element.shape")
    return elements_df.select(
        "file_name",
        "well_formed",
        (col("index") + 1).cast("bigint").alias("record_number"),
        coalesce(masked_element.startswith("{"), lit(False)).alias("is_object"),
        when(col("index").isNull(), col("unreadable"))
        .when(masked_element == "", to_json(element.cast("variant")))
        .otherwise(coalesce(element, lit("null")))
        .alias("record"),
    )


def _extract_csv_fields(lines: DataFrame, entity: Entity) -> DataFrame:
    parts = col("parts")
    field_count_matches = parts.isNotNull() & (size(parts) == len(entity.fields))
    values = (
        parse_csv_value(get(parts, i)).alias(name)
        for i, name in enumerate(entity.fields)
    )
    return (
        extract_csv_records(lines)
        .withColumn("parts", split_csv_line())
        .withColumns(
            {
                "fields": struct(*values),
                "defect": when(~field_count_matches, "field_count"),
                "original": col("line_text"),
            }
        )
    )


def _extract_json_fields(files: DataFrame, entity: Entity) -> DataFrame:
    string_schema = to_ddl(dict.fromkeys(entity.fields, "string"))
    structural_error = when(~col("well_formed"), "bad_file").when(
        ~col("is_object"), "not_object"
    )
    # The parser would normalize a number in a string field (1.10 to 1.1). Quote it to preserve it.
    string_fields = "|".join(
        name for name, dtype in entity.fields.items() if dtype == "string"
    )
    float_pattern = (
        rf'("(?:{string_fields})"\s*:\s*)(?=-?[0-9]+[.eE])({_JSON_NUMBER_PATTERN})'
    )
    content = regexp_replace(
        make_valid_utf8(col("content").cast("string")), float_pattern, '$1"$2"'
    )
    return (
        extract_json_records(spread(files, "file_name").withColumn("content", content))
        .filter(col("record_number").isNotNull() | ~col("well_formed"))
        .withColumns(
            {
                "fields": from_json("record", string_schema, _STRICT_JSON),
                "defect": structural_error,
                "original": col("record"),
            }
        )
    )


def parquet_record_to_json(entity: Entity) -> Column:
    """Serialize a landed Parquet record to JSON, including null fields."""
    return to_json(struct(*entity.fields), {"ignoreNullFields": "false"})


def _extract_parquet_fields(records: DataFrame, entity: Entity) -> DataFrame:
    return records.withColumns(
        {
            "fields": struct(*entity.fields),
            "defect": lit(None).cast("string"),
            "original": parquet_record_to_json(entity),
        }
    )


# Each reader adds ``fields`` (raw values), ``defect`` (structural error) and ``original`` (text).
_FIELD_READERS = {
    "csv": _extract_csv_fields,
    "json": _extract_json_fields,
    "parquet": _extract_parquet_fields,
}


def decode(landed_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast landed records to the entity's schema and flag rejects. No cleansing is applied.

    The result has the entity's fields, ``source_file_name`` and ``source_file_row_number``.
    A reject also has a ``reason``, its ``original`` text and, if a type conversion failed,
    the first failing field in ``bad_field``.
    """
    records_df = _FIELD_READERS[entity.file_format](landed_df, entity)
    landed_types = dict(records_df.select("fields.*").dtypes)
    typed_df = records_df.withColumns(
        {
            f"typed_{name}": convert_type(
                col("fields")[name], landed_types[name], dtype
            )
            for name, dtype in entity.fields.items()
        }
    )
    cast_failures = [
        when(col("fields")[name].isNotNull() & col(f"typed_{name}").isNull(), name)
        for name, dtype in entity.fields.items()
        if dtype != "string"
    ]
    checked_df = typed_df.withColumn(
        "bad_field", when(col("defect").isNull(), coalesce(*cast_failures))
    )
    reason = when(col("bad_field").isNotNull(), "bad_value").otherwise(col("defect"))
    return checked_df.select(
        *(col(f"typed_{name}").alias(name) for name in entity.fields),
        col("file_name").alias("source_file_name"),
        col("record_number").alias("source_file_row_number"),
        reason.alias("reason"),
        "bad_field",
        when(reason.isNotNull(), col("original")).alias("original"),
    )
