"""Row-by-row reference staging loader in plain Python. DuckDB supplies the source rows and their rule violations."""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, timedelta

from salesmart.catalog import TABLES, TYPED_TABLES
from salesmart.sql import prepend_ctes
from tests.support import run_duckdb


@dataclass(eq=False)
class Row:
    table: str
    name: str
    delivered: date | None
    modified: date
    key: str | None
    cells: dict

    @property
    def day(self):
        return self.delivered or self.modified

    @property
    def has_empty_required_text(self):
        return any(
            self.cells.get(field.name) == ""
            for field in TABLES[self.table].fields
            if not field.optional
        )


class ReferenceLoader:
    def __init__(self, folder):
        self.folder = folder
        self.staged = defaultdict(set)
        self.links = defaultdict(list)
        source_rows = self.query(
            "SELECT table_name, row_key, data_date, modified_day, key_value, cells FROM source_rows"
        )
        self.rows = [Row(*row[:-1], json.loads(row[-1])) for row in source_rows]
        self.broken = set(
            self.query("SELECT table_name, row_key, data_date FROM rule_breaks")
        )
        for link in self.query(
            "SELECT table_name, row_key, data_date, parent_table, parent_key FROM parent_links"
        ):
            self.links[link[:3]].append(link[3:])

    def query(self, sql):
        return run_duckdb(self.folder, prepend_ctes(sql)).fetchall()

    def state(self, as_of=date.max):
        sorted_rows = sorted(
            (row for row in self.rows if row.day <= as_of), key=lambda row: row.day
        )
        return list({(row.table, row.name): row for row in sorted_rows}.values())

    def load(self, batch, run_date, fails_extra_check=lambda row: False):
        """Stage the keys of valid rows, parent tables first, and return the rejected rows."""
        key_counts = Counter((row.table, row.key) for row in batch)
        rejected = []
        for row in sorted(batch, key=lambda row: TYPED_TABLES.index(row.table)):
            version = row.table, row.name, row.delivered
            is_orphan = any(
                key not in self.staged[parent] for parent, key in self.links[version]
            )
            is_invalid = (
                version in self.broken
                or _has_invalid_dates(row, run_date)
                or fails_extra_check(row)
            )
            if is_orphan or is_invalid or key_counts[row.table, row.key] > 1:
                rejected.append(row)
            else:
                self.staged[row.table].add(row.key)
        return rejected


def _has_invalid_dates(row, run_date):
    return row.table == "employee" and not (
        "1930-01-01"
        <= row.cells["birthdate"]
        <= str(run_date.replace(year=run_date.year - 18))
        and "1996-07-01" <= row.cells["hiredate"] <= str(run_date + timedelta(1))
    )
