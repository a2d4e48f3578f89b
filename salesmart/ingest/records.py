"""Parse raw CSV records into typed columns, allowing for reordered or missing fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    inline,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, TimestampNTZType

from salesmart.catalog import Field, MaxLength, Range, TableSpec
from salesmart.functions.text import (
    parse_integer,
    parse_timestamp,
    split_csv_record,
    unquote,
)


def conform(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each ``record_text`` using its ``header_line``, adding ``fault`` and the table's typed columns.

    ``fault`` is the first failed check among 'shape', 'type', 'missing', 'length' and 'range', or null for a valid
    record. A typed column is null if the record is invalid or its header omits the field. Unknown fields are ignored.
    """
    split_df = records.withColumn("_names", split("header_line", ","))
    split_df = split_df.withColumn("_fields", split_csv_record(col("record_text")))
    raw_df = split_df.withColumns(
        {_text_column_name(field): _get_raw_field(field) for field in spec.fields}
    )
    unquoted_df = raw_df.withColumns(
        {
            _text_column_name(field): unquote(col(_text_column_name(field)))
            for field in spec.fields
        }
    )
    typed_df = unquoted_df.withColumns(
        {field.name: _parse_field(field) for field in spec.fields}
    )
    validated_df = typed_df.withColumn("fault", _first_validation_error(spec))
    value_columns = [
        when(isnull("fault"), col(name)).alias(name) for name in spec.columns
    ]
    # ``inline`` blocks predicate pushdown. Without it, a filter on ``fault`` would repeat the parsing many times.
    return validated_df.select(
        *records.columns, inline(array(struct("fault", *value_columns)))
    )


def _text_column_name(field: Field) -> str:
    return f"_text_{field.name}"


def _get_raw_field(field: Field) -> Column:
    return get("_fields", array_position("_names", field.name).cast("int") - 1)


def _parse_field(field: Field) -> Column:
    text = col(_text_column_name(field))
    if isinstance(field.data_type, IntegralType):
        return parse_integer(text, field.data_type)
    if isinstance(field.data_type, TimestampNTZType):
        return parse_timestamp(text)
    return text.try_cast(field.data_type)


def _first_validation_error(spec: TableSpec) -> Column:
    text_columns = {field: col(_text_column_name(field)) for field in spec.fields}
    error_conditions = {
        "shape": [
            array_join("_fields", ",") != col("record_text"),
            size("_fields") != size("_names"),
        ],
        "type": [
            (text != "") & isnull(field.name) for field, text in text_columns.items()
        ],
        "missing": [
            coalesce(text == "", lit(field.default is None))
            for field, text in text_columns.items()
            if not field.optional
        ],
        "length": [
            rule.broken() for rule in spec.format_rules if isinstance(rule, MaxLength)
        ],
        "range": [rule.broken() for rule in spec.checks if isinstance(rule, Range)],
    }
    return coalesce(
        *[
            when(condition, error)
            for error, conditions in error_conditions.items()
            for condition in conditions
        ]
    )
