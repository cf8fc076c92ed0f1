"""Convert between flat JSON objects and typed columns in batch and streaming DataFrames."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.barrier import prevent_pushdown
from paysieve.functions.cells import finite_or_null
from paysieve.functions.times import ISO_TIME_OPTIONS, parse_iso_time
from paysieve.schemas import Field, RecordSchema

IS_OBJECT = "is_object"

_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_WRITE_OPTIONS = {"ignoreNullFields": "false", **ISO_TIME_OPTIONS}

# The sentinel is random so a crafted message cannot close the wrapper array early and still pass validation.
_SENTINEL_FIELD = "_seal"
_SENTINEL = secrets.token_hex(8)


def decode_json(
    df: DataFrame,
    schema: RecordSchema,
    json_col: str = "msg_value",
    to_filter: bool = True,
) -> DataFrame:
    """Parse ``json_col``, keeping every row and adding ``is_object`` and one column per field of ``schema``.

    ``is_object`` indicates whether ``json_col`` holds exactly one JSON object; unquoted NaN values are allowed.
    Missing, null, non-finite or mistyped fields become null without affecting the other fields.
    Numbers and booleans in a string field are coerced to strings. A ``variant`` field preserves the JSON value.

    If the new columns are not filtered downstream, pass ``to_filter=False`` to get a plain projection.
    """
    parse_expr = _parse(json_col, *schema)
    parsed_df = df.withColumn(
        "_parsed", prevent_pushdown(parse_expr) if to_filter else parse_expr
    )
    elements = F.col("_parsed")
    is_single_value = (F.size(elements) == 2) & (
        F.get(elements, 1)[_SENTINEL_FIELD] == _SENTINEL
    )
    extracted_df = parsed_df.withColumn(
        "_object", F.when(is_single_value, F.get(elements, 0))
    )
    return extracted_df.select(
        *df.columns,
        F.isnotnull("_object").alias(IS_OBJECT),
        *(_cast_field(field, json_col).alias(field.name) for field in schema),
    )


def decode_objects(
    df: DataFrame, schema: RecordSchema, json_col: str = "msg_value"
) -> DataFrame:
    """Apply :func:`decode_json` and keep only rows where ``json_col`` is a JSON object."""
    return decode_json(df, schema, json_col).where(IS_OBJECT).drop(IS_OBJECT)


def filter_non_objects(df: DataFrame, json_col: str = "msg_value") -> DataFrame:
    """Return the unmodified rows where ``json_col`` is not exactly one JSON object."""
    return (
        decode_json(df, RecordSchema(()), json_col)
        .where(~F.col(IS_OBJECT))
        .drop(IS_OBJECT)
    )


def encode_json(schema: RecordSchema) -> Column:
    """Serialize the schema's columns as a JSON object, keeping nulls. JSON has no NaN or infinity; both become null."""
    return F.to_json(
        F.struct(*(_to_json_safe(field).alias(field.wire_name) for field in schema)),
        _WRITE_OPTIONS,
    )


def simulate_json_round_trip(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return the schema's columns as they would be after :func:`encode_json` and :func:`decode_json`."""
    return df.select(*(_to_json_safe(field).alias(field.name) for field in schema))


def json_text(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def json_number(variant: Column) -> Column:
    """Return the variant's value if it is a finite JSON number, otherwise null."""
    is_number = F.schema_of_variant(variant).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, finite_or_null(variant.try_cast("double")))


def _to_json_safe(field: Field) -> Column:
    return (
        finite_or_null(F.col(field.name))
        if field.kind == "double"
        else F.col(field.name)
    )


def _parse(json_col: str, *fields: Field) -> Column:
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the input in an array
    # with a sentinel, which is parsed as the second element only if nothing follows the object.
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(f',{{"{_SENTINEL_FIELD}": "{_SENTINEL}"}}]')
    )
    ddl_fields = [
        f"`{field.wire_name}`: {'string' if field.kind == 'timestamp' else field.kind}"
        for field in fields
    ]
    ddl_fields.append(f"{_SENTINEL_FIELD}: string")
    return F.from_json(
        wrapped_json, f"array<struct<{', '.join(ddl_fields)}>>", _READ_OPTIONS
    )


def _cast_field(field: Field, json_col: str) -> Column:
    value = F.col(f"_object.`{field.wire_name}`")
    if field.kind == "double":
        return finite_or_null(value)
    if field.kind == "timestamp":
        return parse_iso_time(value)
    if field.kind == "string":
        # Spark returns an object, array or unquoted NaN in a string field as raw JSON. Re-parse only
        # the rare values starting with a brace, bracket or quote to check whether they were really strings.
        variant = F.get(
            _parse(json_col, Field(field.name, "variant", field.wire_name)), 0
        )[field.wire_name]
        return F.when(
            F.ascii(value).isin(*map(ord, '{["')), json_text(variant)
        ).otherwise(value)
    return value
