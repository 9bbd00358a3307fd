"""Schemas for JSON sources and strict JSON parsing against a schema."""

from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ITEM_SCHEMA = _struct_type(
    product_id=StringType(), quantity=LongType(), unit_price=DoubleType()
)
ORDER_SCHEMA = _struct_type(
    order_id=StringType(),
    customer_id=StringType(),
    order_ts=StringType(),
    status=StringType(),
    currency=StringType(),
    items=ArrayType(ITEM_SCHEMA),
)
PAGE_SCHEMA = _struct_type(
    page=LongType(), next_page=LongType(), data=ArrayType(ORDER_SCHEMA)
)
# An object with arbitrary fields, a page of such objects, and a document of raw JSON pages.
VARIANT_OBJECT_SCHEMA = MapType(StringType(), VariantType())
VARIANT_PAGE_SCHEMA = _struct_type(
    page=LongType(), next_page=LongType(), data=ArrayType(VARIANT_OBJECT_SCHEMA)
)
PAGED_DOCUMENT_SCHEMA = _struct_type(pages=ArrayType(StringType()))
RATE_DOCUMENT_SCHEMA = _struct_type(rates=MapType(StringType(), DoubleType()))

ORDER_FIELDS = tuple(name for name in ORDER_SCHEMA.names if name != "items")

# The key is random so that input cannot forge it and close the envelope early.
_SENTINEL_KEY = uuid4().hex

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_parsed_json(
    df: DataFrame, json_column: str, schema: StructType, output_column: str
) -> DataFrame:
    """Parse ``json_column`` into the struct ``output_column``.

    The result is null unless the input is exactly one JSON object matching ``schema``. Fields may
    be null or missing, and unknown fields are ignored.
    """
    # Spark stops parsing after the first value. Wrapping the input in an envelope exposes any
    # trailing content as an extra or missing key.
    prefix = '{"envelope":{"text":'
    suffix = ',"' + _SENTINEL_KEY + '":null}}'
    envelope = F.concat(F.lit(prefix), F.col(json_column), F.lit(suffix))
    envelope_schema = _struct_type(
        envelope=MapType(StringType(), schema), corrupt=StringType()
    )
    content = F.col("_parsed.envelope")
    has_expected_keys = F.map_keys(content) == F.lit(["text", _SENTINEL_KEY])
    is_valid = (
        has_expected_keys
        & F.isnull("_parsed.corrupt")
        & _has_valid_string_types(json_column, schema)
    )
    # Explode a single-element array so that predicate pushdown doesn't parse the JSON again.
    return (
        df.withColumn(
            "_parsed",
            F.explode(
                F.array(F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS))
            ),
        )
        .withColumn(
            output_column, F.explode(F.array(F.when(is_valid, content["text"])))
        )
        .drop("_parsed")
    )


def explode_order_lines(
    orders_df: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Explode the struct column ``order`` into one row per item, with a 1-based ``item_pos``.

    A null items array produces no rows; an empty array produces one row at position 0.
    """
    items = F.col("order.items")
    return (
        orders_df.filter(items.isNotNull())
        .select("*", F.posexplode_outer(items).alias("_index", "_item"))
        .select(
            *passthrough_columns,
            F.coalesce(F.col("_index") + 1, F.lit(0)).alias("item_pos"),
            *[f"order.{name}" for name in ORDER_FIELDS],
            "_item.*",
        )
    )


def _has_valid_string_types(json_column: str, schema: StructType) -> Column:
    """Check that the schema's string fields hold JSON strings or nulls.

    Spark coerces any value to a string, so possible mismatches are parsed again as variants.
    """
    field_names = _string_fields(schema)
    if not field_names:
        return F.lit(True)
    # Field names may also be written with Unicode escapes.
    needs_type_check = F.col(json_column).rlike(
        rf'"(?:{"|".join(field_names)})"\s*+:\s*+[^"n]|\\u00[5-7]'
    )
    parsed = F.from_json(json_column, _strings_as_variants(schema))
    return F.when(needs_type_check, _variants_are_strings(parsed, schema)).otherwise(
        True
    )


def _string_fields(data_type: DataType) -> list[str]:
    if isinstance(data_type, ArrayType):
        return _string_fields(data_type.elementType)
    names = []
    for field in data_type if isinstance(data_type, StructType) else ():
        names += (
            [field.name]
            if field.dataType == StringType()
            else _string_fields(field.dataType)
        )
    return names


def _strings_as_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return _struct_type(
            **{field.name: _strings_as_variants(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_as_variants(data_type.elementType))
    return VariantType() if data_type == StringType() else data_type


def _variants_are_strings(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            [
                _variants_are_strings(value[field.name], field.dataType)
                for field in data_type
            ],
        )
    if isinstance(data_type, ArrayType):
        all_valid = F.forall(
            value, lambda element: _variants_are_strings(element, data_type.elementType)
        )
        return value.isNull() | all_valid
    if data_type == StringType():
        return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
    return F.lit(True)
