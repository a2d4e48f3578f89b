"""The result of each job, stated a second time in DuckDB SQL. The tests compare the two.

Each package keeps these statements in its ``sql`` folder. They run on the extracts, registered as views under their
own names, and may read from one another by file name, as from ``current_headers``.
"""

import functools
import re
from pathlib import Path


def load_query(name: str) -> str:
    """The self-contained query for the file of this name."""
    return prepend_ctes(_files()[name])


def prepend_ctes(query: str) -> str:
    """Put the files that ``query`` reads from in front of it, as common table expressions."""
    views: dict[str, str] = {}

    def collect(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if name in _files() and name not in views:
                collect(_files()[name])
                views[name] = _files()[name]

    collect(query)
    definitions = ",\n".join(f"{name} AS (\n{text})" for name, text in views.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if views else query


@functools.cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
