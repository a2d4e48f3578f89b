"""Manifests for committed writes.

Each write goes to its own folder and is committed only once a small manifest references it. Readers never see partial
writes, failed writes need no cleanup, and nothing is overwritten or deleted. Assumes one writer per table at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

Manifest = dict[str, Any]


def validate_path_segment(name: str) -> str:
    """Return ``name`` if it is a safe path segment, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
    return name


def find_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to ``root``, on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()
    )
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    )


class ManifestLog:
    """Commit log for the tables under ``root``. Versions are numbered from 1, so finding one needs no file listing."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def tables(self) -> list[str]:
        return sorted(
            path.split("/")[0]
            for path in find_paths(self._spark, self.root, "*/_receipts/1.json")
        )

    def latest(self, table: str) -> Manifest | None:
        version = self._count(table)
        return self._read(table, version) if version else None

    def all(self, table: str, labels: Sequence[str] | None = None) -> list[Manifest]:
        """Return the table's manifests, oldest first, optionally only those with any of ``labels``."""
        if labels is None:
            return [self._read(table, index + 1) for index in range(self._count(table))]
        folders = [
            self._within(table, f"labels/{validate_path_segment(label)}")
            for label in labels
        ]
        pointers = [
            entry
            for folder in filter(self._files.exists, folders)
            for entry in self._files.listStatus(folder)
        ]
        versions = sorted({int(pointer.getPath().getName()) for pointer in pointers})
        # An aborted write may have left a stale pointer to a version that another write later committed.
        manifests = [
            self._read(table, version)
            for version in versions
            if self._exists(table, version)
        ]
        return [
            manifest for manifest in manifests if set(manifest["labels"]) & set(labels)
        ]

    def add(self, table: str, manifest: Manifest, labels: Sequence[str] = ()) -> None:
        version = self._count(table) + 1
        for label in labels:
            self._files.createNewFile(
                self._within(table, f"labels/{validate_path_segment(label)}/{version}")
            )
        temp_path = self._within(table, f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest | {"labels": list(labels)}).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._within(table, f"{version}.json")):
            raise OSError(
                f"could not write receipt {version}; is another job writing {table}?"
            )

    def _count(self, table: str) -> int:
        upper_bound = 1
        while self._exists(table, upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda v: not self._exists(table, v),
            )
            - 1
        )

    def _exists(self, table: str, version: int) -> bool:
        return self._files.exists(self._within(table, f"{version}.json"))

    def _within(self, table: str, relative_path: str) -> Any:
        return self._path(
            f"{self.root}/{validate_path_segment(table)}/_receipts/{relative_path}"
        )

    def _read(self, table: str, version: int) -> Manifest:
        stream = self._files.open(self._within(table, f"{version}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
