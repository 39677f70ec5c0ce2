"""Compare the split-based CSV reader with the whole-file reader on synthetic, often malformed, data."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from citymart.jobs.companies import load_and_validate_daily_files
from citymart.jobs.inventory import refresh_inventory
from citymart.scratch import materialize
from citymart.sources import company_files, csv_splits
from citymart.sources.csv_splits import read_csv_files, scan_lines
from citymart.sources.csv_text import explode_csv_records
from citymart.sources.files import FileSystem
from tests.support import (
    HEADER,
    multiset,
    configured,
    day,
    create_df,
    rows,
    write_company_file,
)

CSV_FRAGMENTS = [
    "x",
    "é🌴",
    ",",
    ",",
    '"',
    '""',
    '"\n"',
    "\n",
    "\n",
    "\r",
    "\r\n",
    "\ufeff",
]
HEADERS = [
    "",
    "a,b\n",
    "b,a,c,d\r\n",
    '\ufeff"a",b,a,c\n',
    '\n\r\n"two\nlines",b,a\n',
    "a,c\n",
]
HANDWRITTEN_CSV_FILES = [
    'a,b\r\n"é\r\n\r\n🌴",2\r\n3,"""\n"\r'.encode(),
    b'a,b\n"' + b"1,2\n" * 20 + b'",3\n4,5',
    b'a,b\n1,"never closed\n2,3\n',
    "a,b\n1,2\n3,é\n".encode("latin-1"),
    "\ufeff".encode(),
    "\ufeffa,b\n1,2\r".encode(),
]


def split_size_conf(split_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    rng = Random(5)
    csv_dir = tmp_path_factory.mktemp("csv") / "a b+c%"
    texts = (
        rng.choice(HEADERS)
        + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(2, 16)))
        for _ in range(26)
    )
    csv_dir.mkdir()
    for index, content in enumerate(
        [*HANDWRITTEN_CSV_FILES, *(text.encode() for text in texts)]
    ):
        (csv_dir / f"[{index:02d}].csv").write_bytes(content)
    return FileSystem(spark, str(csv_dir)).entries(str(csv_dir))


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 1 << 20])
def test_rows_and_parse_errors_are_independent_of_split_size(
    spark, files, split_bytes, monkeypatch
):
    # Coalesce the splits into a few tasks, because starting a Python worker for each byte would take minutes.
    monkeypatch.setattr(
        csv_splits, "scan_lines", lambda *args: scan_lines(*args).coalesce(4)
    )
    contents = [
        (index, Path(file.path.removeprefix("file:")).read_bytes())
        for index, file in enumerate(files)
    ]
    expected = rows(
        explode_csv_records(
            create_df(spark, "file int, content binary", contents),
            ["a", "b"],
            keep=["file"],
        )
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}

    def materialize_lines(lines_df):
        """Apply the split size only to the CSV scan, not to later reads of the materialized lines."""
        with configured(spark, split_size_conf(split_bytes) | small_batch_conf):
            materialized_df = materialize(lines_df)
        assert materialized_df.filter("split > 0").isEmpty() == all(
            file.size <= split_bytes for file in files
        )
        return materialized_df

    assert rows(read_csv_files(spark, files, ["a", "b"], materialize_lines)) == expected
    assert {
        (0, "é\r\n\r\n🌴", "2", None),
        (0, "3", '"\n\r', None),
        (1, "1,2\n" * 20, "3", None),
    } <= set(expected)
    assert {fault for *_, fault in expected} == {
        None,
        "malformed",
        "bad_encoding",
        "empty",
        "missing_column",
    }


def test_large_file_with_quoted_newlines_is_read_in_parallel(spark, warehouse, inbox):
    addresses = [
        f'{key} Rue "Haute",' + "\r\n1,2,3,4,5" * (key % 4) for key in range(30_000)
    ]
    escaped = (address.replace('"', '""') for address in addresses)
    write_company_file(
        inbox,
        2,
        *(f'{key},"{address}",Évry,1,{{ds}}' for key, address in enumerate(escaped)),
    )
    lines_per_task = Counter()

    def materialize_lines(lines_df):
        materialized_df = materialize(lines_df.withColumn("task", spark_partition_id()))
        lines_per_task.update(dict(materialized_df.groupBy("task").count().collect()))
        return materialized_df

    with configured(spark, split_size_conf(150_000)):
        records_df = company_files.read_daily_csv(
            spark, company_files.find_daily_files(spark, str(inbox)), materialize_lines
        )
        assert rows(records_df, "id", "address") == multiset(
            *((str(key), text) for key, text in enumerate(addresses))
        )
        (delivery,) = load_and_validate_daily_files(warehouse, [day(2)]).values()
    assert (delivery.rows, delivery.reason) == (30_000, None)
    assert max(lines_per_task.values()) < lines_per_task.total() / 10


def test_inventory_refresh_scans_only_new_or_incomplete_files(
    warehouse, inbox, monkeypatch
):
    scanned = []
    original_scan = company_files.scan_lines
    monkeypatch.setattr(
        company_files,
        "scan_lines",
        lambda spark, parts: scanned.extend(parts) or original_scan(spark, parts),
    )

    def refresh() -> tuple[list[str], Counter]:
        scanned.clear()
        inventory = rows(
            refresh_inventory(warehouse), "file_name", "header", "missing_parts"
        )
        return [part.name for part in scanned], inventory

    write_company_file(inbox, 2)
    (inbox / "2024-01-03.csv").mkdir()
    (inbox / "2024-01-03.csv" / "1-of-2").write_text("\ufeff\r\nid\r\n1")
    single_file = ("2024-01-02.csv", HEADER, 0)
    multipart_file = ("2024-01-03.csv", "id")
    assert refresh() == (
        ["2024-01-02.csv", "1-of-2"],
        multiset(single_file, (*multipart_file, 1)),
    )
    assert (
        load_and_validate_daily_files(warehouse, [day(3)])[day(3)].reason
        == "missing_part (1)"
    )
    (inbox / "2024-01-03.csv" / "2-of-2").write_text("id")
    assert refresh() == (["1-of-2"], multiset(single_file, (*multipart_file, 0)))
    (inbox / "2024-01-02.csv").unlink()
    assert refresh() == ([], multiset((*multipart_file, 0)))
