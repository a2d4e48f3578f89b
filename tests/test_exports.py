"""Test loading CSV exports from external tools. All records are synthetic, and some are deliberately malformed."""

import csv
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from salesmart.clock import CUTOVER_RUN, FIRST_DAILY_RUN
from salesmart.ingest.loads import LoadOptions, load_day, load_full
from salesmart.sources.exports import ExportSource, read_csv_records
from tests.awkward import TEXTS
from tests.support import rows


def exports(spark, folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return ExportSource(spark, str(folder))


def test_text_round_trips_through_csv_export(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    texts = [*TEXTS, '"\n"', "\n\n", 'a,"\r\n,b\r', "line\n" * 300]
    folder = tmp_path / "salesreason.csv"
    folder.mkdir()
    header = ["name", "salesreasonid", "other"]
    layouts = [(header, csv.QUOTE_MINIMAL), (header[::-1], csv.QUOTE_ALL)]
    for part, (columns, quoting) in enumerate(layouts):
        with (folder / f"{part}.csv").open(
            "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(file, columns, quoting=quoting)
            writer.writeheader()
            writer.writerows(
                {"salesreasonid": 2**60 + n, "name": text, "other": text}
                for n, text in enumerate(texts)
            )
    expected = [
        (2**60 + n, text or None, None, None)
        for n, text in enumerate(texts)
        for _ in layouts
    ]
    assert (
        rows(ExportSource(spark, str(tmp_path)).extract("salesreason").rows) == expected
    )


def test_large_file_is_split_across_partitions(
    spark, configure, many_partitions, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records = [f'{n},"two\nlines"' if n % 5 == 0 else f"{n},plain" for n in range(3000)]
    (tmp_path / "one.csv").write_text("\n".join(["id,name", *records]))
    actual = (
        read_csv_records(spark, str(tmp_path / "one.csv"))
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(actual["record_text"]) == sorted(records)
    assert actual["task"].value_counts().max() < len(records) / 2


@pytest.mark.parametrize("block_bytes", [7, 64, 10_000])
def test_records_are_independent_of_block_boundaries(
    spark, configure, tmp_path, block_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    fields = [
        "a,b",
        '5" wheel,b',
        '"a\n","\nb"',
        '"\n\n""\n",b',
        'a,"\n"',
        '"' + "line\n" * 15 + '",b',
        '"a\nb,",c',
    ]
    records = [
        f"{n},{text}" for n, text in enumerate(random.Random(0).sample(fields * 5, 35))
    ]
    (tmp_path / "one.csv").write_bytes(
        "\r\n".join(["id,one,other", *records, '35,"never\nclosed']).encode()
    )
    actual = read_csv_records(spark, str(tmp_path / "one.csv")).collect()
    assert sorted(row.record_text for row in actual) == sorted(
        [*records, '35,"never\nclosed']
    )
    assert all(row.names == ["id", "one", "other"] for row in actual)


def test_lines_are_numbered_across_arrow_batches_without_a_shuffle(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    captured, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: captured.append(self._df) or write(self, path),
    )
    fields = ["plain", '5" wheel', '"a\n\n""\nb"', '"' + "line\n" * 7 + '"']
    records = [f"{n},{text}" for n, text in enumerate(fields * 4)]
    (tmp_path / "one.csv").write_bytes(
        "\n".join(["id,name", *records, "\r", "16,"]).encode() + b"\xff"
    )
    actual = rows(read_csv_records(spark, str(tmp_path / "one.csv")), "record_text")
    assert actual == sorted((text,) for text in [*records, "16,\ufffd"])
    (lines,) = captured
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()


def test_invalid_records_are_quarantined_individually(spark, lake, staging, tmp_path):
    violations = {
        '2,5" wheel,1,1,g,2024-01-01': ["shape"],
        "3,short": ["shape"],
        "4.5,a,unknown,1,g,2024-02-30": [
            "type:shipmethodid",
            "type:shipbase",
            "type:modifieddate",
        ],
        '6,"",0,1,g,2024-01-01': ["required:name", "range:shipbase"],
    }
    lines = [
        "shipmethodid,name,shipbase,shiprate,rowguid,modifieddate",
        *violations,
        "",
    ]
    lines.append('279.0,"by\nsea",1e-4,2.50,007,2024-03-10T02:30:00.000001')
    source = exports(spark, tmp_path / "exports", {"shipmethod.csv": "\n".join(lines)})
    for _ in range(2):
        assert rows(
            load_full(source, lake, staging, CUTOVER_RUN),
            "batch_rows",
            "bad_rows",
            "inserted",
        ) == [(5, 4, 1)]
    assert rows(staging.read("shipmethod").drop("created_at")) == [
        (
            279,
            "by\nsea",
            Decimal("0.0001"),
            Decimal("2.5"),
            "007",
            datetime(2024, 3, 10, 2, 30, 0, 1),
        )
    ]
    quarantine = staging.quarantine.read("shipmethod")
    assert [reasons for (reasons,) in rows(quarantine, "broken_rules")] == sorted(
        violations.values()
    )
    assert [text for (text,) in rows(quarantine, "record_text")] == [
        *list(violations)[:3],
        None,
    ]


def test_omitted_columns_use_existing_values_or_defaults(
    spark, lake, staging, tmp_path
):
    initial_csv = "salesreasonid,name,reasontype,modifieddate\n1,old,kept,2024-01-01\n"
    load_full(
        exports(spark, tmp_path / "first", {"salesreason.csv": initial_csv}),
        lake,
        staging,
        CUTOVER_RUN,
    )
    partial_source = exports(
        spark, tmp_path / "second", {"salesreason.csv": "Label,ID\nnew,1\nno type,2\n"}
    )
    options = LoadOptions(
        "quarantine", columns={"salesreason": {"salesreasonid": "id", "name": "label"}}
    )
    load_day(partial_source, lake, staging, FIRST_DAILY_RUN, options)
    assert rows(staging.read("salesreason")) == [
        (1, "new", "kept", datetime(2024, 1, 1), CUTOVER_RUN.local_time)
    ]
    assert rows(staging.quarantine.read("salesreason"), "broken_rules") == [
        (["required:reasontype"],)
    ]
    with pytest.raises(LookupError, match="salesreasonid"):
        partial_source.extract("salesreason")
