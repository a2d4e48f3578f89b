"""Parse XML columns that may contain malformed documents.

Spark's ``xpath`` functions fail the job on malformed XML, and ``from_xml`` accepts some of it. Most documents are flat
(a root with text-only children) and are handled by a regex in the JVM. The rest fall back to an XML parser in a Python
UDF, which parses each distinct document once per batch. External entities are never fetched.
"""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, regexp_extract, when

_NAME = r"[A-Za-z_]\w*+"
# Literal character data only: no markup, entity or character references, or carriage returns.
_TEXT = r"[\t\n\x20-\x{D7FF}&&[^<>&]]*+"
_FLAT_DOCUMENT = rf"\A<({_NAME})>{_TEXT}(?:<({_NAME})>{_TEXT}</\2>{_TEXT})*+</\1>\z"


def extract_child_text(column: str, tag: str) -> Column:
    """Extract the text of the root's first child element named ``tag``.

    Returns an empty string if there is no such child, and null if the value is not a single well-formed document.
    """
    is_flat = col(column).rlike(_FLAT_DOCUMENT)
    flat_text = when(
        is_flat, regexp_extract(column, rf"(?<!\A)<{re.escape(tag)}>([^<]*)", 1)
    )
    return coalesce(flat_text, _parse_documents(when(~is_flat, col(column)), tag))


def is_well_formed(column: str) -> Column:
    """Check whether the value is exactly one well-formed XML document. Returns null for null input."""
    is_flat = col(column).rlike(_FLAT_DOCUMENT)
    return is_flat | _parse_documents(when(~is_flat, col(column)), None).isNotNull()


def _parse_documents(documents: Column, tag: str | None) -> Column:
    # Keep the UDF nested and self-contained so it is serialized by value and executors do not need this package.
    @arrow_udf("string")
    def parse_batch(batch: pa.Array) -> pa.Array:
        from xml.etree.ElementTree import TreeBuilder
        from xml.parsers import expat

        def parse(text: str) -> str | None:
            tree, parser = TreeBuilder(), expat.ParserCreate()
            if tag:
                parser.StartElementHandler = tree.start
                parser.EndElementHandler = tree.end
                parser.CharacterDataHandler = tree.data
            try:
                parser.Parse(text, True)
            except expat.ExpatError:
                return None
            return (
                next(
                    (
                        "".join(child.itertext())
                        for child in tree.close()
                        if child.tag == tag
                    ),
                    "",
                )
                if tag
                else ""
            )

        encoded = batch.dictionary_encode()
        return pa.array(map(parse, encoded.dictionary.to_pylist()), pa.string()).take(
            encoded.indices
        )

    return parse_batch(documents)
