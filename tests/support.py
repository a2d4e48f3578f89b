"""Test helpers for collecting Spark results and comparing them with DuckDB results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse
from xml.etree import ElementTree

import duckdb

from salesmart.catalog import Uuid, Xml

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def sort_rows(tuples):
    def sort_key(value):
        return value is None, (
            float(f"{value:.6g}") if isinstance(value, float) else value
        )

    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


@contextmanager
def unreadable(files):
    """Temporarily overwrite the test's own data files with zeros, so that any job that reads one fails."""
    contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(file).path)) for file in files)
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


def parse_xml(text):
    try:
        return ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        return None


def find_format_violation(field, value):
    """Return the name of the format rule that the value violates, or None."""
    if value is None:
        return None
    if field.format is Xml and parse_xml(value) is None:
        return "xml"
    if field.format is Uuid and re.sub("[0-9a-fA-F]", "h", value) != "-".join(
        "h" * n for n in (8, 4, 4, 4, 12)
    ):
        return "uuid"
    return "length" if field.length and len(value) > field.length else None


def run_duckdb(folder, query):
    """Run a DuckDB query against the Parquet extracts in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(query)


def assert_matches_sql(df, folder, query):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result. Only doubles use a tolerance."""
    relation = run_duckdb(folder, query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, types, strict=True))
    actual = rows(df)
    expected = sort_rows(relation.fetchall())
    assert len(actual) == len(expected), folder
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{folder}: {actual_row} != {expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
