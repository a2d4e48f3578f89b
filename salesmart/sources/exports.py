"""Read order system tables from files exported by another tool: ``<table>.csv`` or ``<table>.parquet``, file or folder.

CSV files use the standard dialect: UTF-8 with a header, where a double-quoted field may contain commas, line breaks
and doubled quotes. An empty field is null, and an integer may end in ``.0``. Whitespace is not trimmed, and no other
value has a special meaning. Column order may differ between the files of one table.
"""

from collections.abc import Iterator
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    min_by,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

from salesmart.catalog import TABLES, TableSpec
from salesmart.functions.dates import in_date_range
from salesmart.functions.text import (
    is_plain_record,
    parse_decimal,
    parse_integer,
    parse_timestamp,
    split_csv_record,
    unquote,
)
from salesmart.scratch import materialize
from salesmart.sources.receipts import find_paths
from salesmart.sources.source import (
    RAW_RECORD,
    UNREADABLE,
    Aliases,
    Extract,
    conform_to_catalogue,
    resolve_source_columns,
)

# Matches any number of complete fields followed by a quoted field that is still open at the end of the line.
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|[^",]*+),)*+"(?:[^"]++|"")*+\z'


class ExportSource:
    """A ``Source`` that exposes the catalogue tables found in an export folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = {
            path.rpartition(".")[0]: path
            for path in find_paths(spark, self.folder, "*.{csv,parquet}")
        }
        self.tables = tuple(name for name in TABLES if name in self._files)
        if not self.tables:
            raise LookupError(f"there are no exported tables in {folder}")

    def extract(
        self, name: str, day: date | None = None, aliases: Aliases | None = None
    ) -> Extract:
        path = f"{self.folder}/{self._files[name]}"
        spec = TABLES[name]
        if path.endswith(".csv"):
            df = parse_records(read_csv_records(self.spark, path), spec, aliases)
        else:
            df = conform_to_catalogue(self.spark.read.parquet(path), spec, aliases)
        if day is not None and "modifieddate" in df.columns:
            # Keep rows with a null modifieddate so they are rejected downstream instead of silently dropped.
            df = df.filter(in_date_range("modifieddate", day) | isnull("modifieddate"))
        return Extract(df)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each CSV record as ``record_text``, with its file's header columns in ``names``.

    Spark's CSV reader repairs bad quoting and changes line endings inside fields. This reader preserves a badly quoted
    record without affecting the records after it. Each file block is processed independently, and only one summary
    row per block is exchanged.
    """
    # File splits depend on the available cores. Materialize the lines so both passes see the same blocks.
    lines = materialize(_read_block_lines(spark, path), compact=True)
    parse_state = when(col("begins_quoted"), col("if_quoted")).otherwise(
        col("if_unquoted")
    )
    numbered_lines = lines.join(
        broadcast(_block_start_states(lines)), ["file", "block"]
    ).withColumns(
        {
            "record": col("records_before") + col("place") - parse_state["continued"],
            "is_whole": parse_state["ends"] & ~col("is_odd"),
        }
    )
    data_lines = numbered_lines.filter("record > 0")
    sorted_lines = sort_array(collect_list(struct("block", "place", "value")))
    multiline_records = (
        data_lines.filter("NOT is_whole")
        .groupBy("file", "names", "record")
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    records = (
        data_lines.filter("is_whole")
        .select("names", "value")
        .union(multiline_records.select("names", "value"))
    )
    text = when(
        col("value").endswith("\r"), regexp_replace("value", r"\r\z", "")
    ).otherwise(col("value"))
    return records.filter(~col("value").isin("", "\r")).select(
        "names", make_valid_utf8(text).alias(RAW_RECORD)
    )


def _read_block_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each line with two parse states: one if its block starts inside a quoted field, and one if it does not.

    A parse state holds whether the line ``ends`` a record and how many earlier lines in the block ``continued`` onto
    the next line. Each task reads its blocks' lines in order and keeps running counts, which avoids a shuffle.
    """
    line = col("value")
    is_odd = line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    lines = spark.read.text(path, lineSep="\n").select(
        line,
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        # An odd quote count opens or closes a field. If the line cannot open one, the state resets to unquoted.
        is_odd.alias("is_odd"),
        (is_odd & ~line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("settles"),
    )

    # Nested and self-contained so it is serialized with the plan and executors do not need this package installed.
    def add_parse_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends.to_numpy()
                for name in ("file", "block")
            ]
            for start, stop in pairwise([0, *np.union1d(*run_ends).tolist()]):
                chunk = batch.slice(start, stop - start)
                if (
                    block := (chunk["file"][0].as_py(), chunk["block"][0].as_py())
                ) != current_block:
                    current_block = block
                    offset = 0
                    prev_odd_lines = 0
                    prev_reset = 0
                    prev_continued = [0, 0]
                is_odd, is_reset = (
                    chunk[name].to_numpy(zero_copy_only=False)
                    for name in ("is_odd", "settles")
                )
                line_index = offset + np.arange(len(chunk))
                odd_lines = prev_odd_lines + np.cumsum(is_odd)
                last_reset = np.maximum.accumulate(
                    np.where(is_reset, odd_lines, prev_reset)
                )
                cols = {
                    "place": line_index,
                    "odd_lines": odd_lines,
                    "settled": pa.array(last_reset, mask=last_reset == 0),
                }
                cols["is_edge"] = (line_index == 0) | (line_index == line_index[-1])
                for starts_quoted, name in enumerate(("if_unquoted", "if_quoted")):
                    is_open = (
                        odd_lines - np.where(last_reset > 0, last_reset, -starts_quoted)
                    ) % 2
                    continued = prev_continued[starts_quoted] + np.cumsum(is_open)
                    cols[name] = pa.StructArray.from_arrays(
                        [continued - is_open, is_open == 0], ["continued", "ends"]
                    )
                    prev_continued[starts_quoted] = continued[-1]
                offset = line_index[-1] + 1
                prev_odd_lines = odd_lines[-1]
                prev_reset = last_reset[-1]
                yield pa.record_batch(
                    {name: chunk[name] for name in ("value", "file", "block", "is_odd")}
                    | cols
                )

    state_type = "struct<continued: bigint, ends: boolean>"
    # Each task writes a file, so cap the task count at the larger of the shuffle partitions and default parallelism.
    max_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return lines.coalesce(max_tasks).mapInArrow(
        add_parse_states,
        "value string, file string, block bigint, is_odd boolean, place bigint, odd_lines bigint, settled bigint, "
        f"is_edge boolean, if_unquoted {state_type}, if_quoted {state_type}",
    )


def _block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's quote state (``begins_quoted``), record offset (``records_before``) and header ``names``."""

    def count_records(state: str) -> Column:
        return F.max(
            col("place") - col(state)["continued"] + col(state)["ends"].cast("int")
        ).alias(state)

    # Edge rows are enough: they include each block's first and last line, and the running counts never decrease.
    blocks = (
        lines.filter("is_edge")
        .groupBy("file", "block")
        .agg(
            *[F.max(name).alias(name) for name in ("odd_lines", "settled")],
            *map(count_records, ("if_quoted", "if_unquoted")),
            min_by("value", "place").alias("first_line"),
        )
    )
    file_window = Window.partitionBy("file").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_reset = zeroifnull(
        F.max(col("odd_before") + col("settled")).over(preceding_window)
    )
    record_count = when(col("begins_quoted"), col("if_quoted")).otherwise(
        col("if_unquoted")
    )
    header = regexp_replace(
        first("first_line").over(file_window), r"\A\x{FEFF}|\r\z", ""
    )
    return (
        blocks.withColumns(
            {
                "odd_before": zeroifnull(F.sum("odd_lines").over(preceding_window)),
                "header": header,
            }
        )
        .withColumn("begins_quoted", (col("odd_before") - last_reset) % 2 == 1)
        .withColumn(
            "records_before", zeroifnull(F.sum(record_count).over(preceding_window))
        )
        .withColumn("names", transform(split_csv_record(col("header")), unquote))
        .select("file", "block", "begins_quoted", "records_before", "names")
    )


def parse_records(
    records: DataFrame, spec: TableSpec, aliases: Aliases | None = None
) -> DataFrame:
    """Parse the supplied CSV fields into typed columns. Report malformed records and type errors in ``unreadable``."""
    layouts = records.select("names").distinct()
    headers = [
        row.names
        for row in layouts.select(sort_array("names").alias("names"))
        .distinct()
        .limit(2)
        .collect()
    ]
    if len(headers) > 1:
        raise ValueError(f"the files of {spec.name} do not all have the same columns")
    mapping = (
        resolve_source_columns(spec, headers[0], aliases)
        if headers
        else {name: name for name in spec.columns}
    )

    record = col(RAW_RECORD)
    split_df = records.withColumn("fields", split_csv_record(record))
    is_plain = is_plain_record(record)
    unquoted = when(array_join("fields", ",") == record, transform("fields", unquote))
    values = when(
        size("fields") == size("names"),
        when(is_plain, col("fields")).otherwise(unquoted),
    )
    string_df = split_df.withColumn("values", values).select(
        RAW_RECORD,
        isnull("values").alias("misshapen"),
        *[
            get("values", array_position("names", old).cast("int") - 1).alias(new)
            for new, old in mapping.items()
        ],
    )
    string_df = string_df.withColumns(
        {name: when(col(name) != "", col(name)) for name in mapping}
    )
    typed_cols = {
        name: _parse_value(col(name), spec.schema[name].dataType) for name in mapping
    }
    type_errors = [
        when(isnotnull(name) & value.isNull(), f"type:{name}")
        for name, value in typed_cols.items()
    ]
    errors = concat_ws(",", when(col("misshapen"), "shape"), *type_errors).alias(
        UNREADABLE
    )
    parsed = string_df.select(
        *[value.alias(name) for name, value in typed_cols.items()], errors, RAW_RECORD
    )
    return parsed.withColumns(
        {
            name: when(col(UNREADABLE) != "", col(name))
            for name in (UNREADABLE, RAW_RECORD)
        }
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, DateType | TimestampNTZType):
        # Exporters write midnight timestamps as plain dates, and may use T as the date/time separator.
        timestamp_text = when(
            length(text) == 10, concat(text, lit(" 00:00:00"))
        ).otherwise(text)
        return parse_timestamp(replace(timestamp_text, lit("T"), lit(" "))).cast(
            data_type
        )
    return text
