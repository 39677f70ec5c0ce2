import os
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.errors import AnalysisException, PythonException

from citymart import schemas
from citymart.jobs.companies import load_and_validate_daily_files, upsert_daily_files
from citymart.jobs.uploads import ingest_uploads
from citymart.plans.companies.arrivals import build_arrival_calendar
from citymart.replay.inputs import deliver_daily_files, write_daily_files
from citymart.schemas import COMPANY_FILE_COLUMNS
from citymart.sources.company_files import (
    find_daily_files,
    list_company_files,
    read_daily_csv,
)
from citymart.sources.csv_text import explode_csv_records, parse_csv_files
from citymart.sources.files import FileSystem
from citymart.sources.uploads import read_uploads
from citymart.streaming.companies import rejected_files, stream_upsert
from tests.support import (
    HEADER,
    multiset,
    day,
    create_df,
    get_executed_plan,
    rows,
    write_company_file,
)


def generate_malformed_csv(
    rng: Random, fragments: list[str], fragment_limit: int
) -> str:
    """Generate deliberately malformed CSV test data from random fragments."""
    return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))


def reference_parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV records one character at a time, returning None on an unclosed quote."""
    text = text.removeprefix("\ufeff")
    records = []
    pos = 0
    while pos < len(text):
        start, record = pos, []
        while True:
            field = ""
            if text.startswith('"', pos):
                pos += 1
                while not text.startswith('"', pos) or text.startswith('""', pos):
                    if pos >= len(text):
                        return None
                    field = field + text[pos]
                    pos = pos + (2 if text[pos] == '"' else 1)
                pos += 1
            while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
                field, pos = field + text[pos], pos + 1
            record.append(field)
            if not text.startswith(",", pos):
                break
            pos += 1
        if pos > start:
            records.append(record)
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def expected_parse_result(text: str) -> tuple:
    records = reference_parse_csv(text)
    if records == []:
        return "empty", None
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "malformed", None
    if not {"a", "b"} <= set(records[0]):
        return "missing_column", None
    indices = [records[0].index(name) for name in "ab"]
    return None, [
        tuple(record[index] if index < len(record) else None for index in indices)
        for record in records[1:]
    ]


def test_csv_column_parsing_matches_reference_parser(spark):
    rng = Random(1)
    headers = ["", "a,b\n", "b,a,c\r\n", '\ufeff"a",b,a,c\n', "\na,c\n"]
    fragments = [
        "x",
        "é🌴",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "\u2028",
    ]
    texts = {
        rng.choice(headers) + generate_malformed_csv(rng, fragments, 12)
        for _ in range(3000)
    }
    parsed_df = parse_csv_files(
        create_df(spark, "content string", [(text,) for text in texts]), ["a", "b"]
    )
    assert {row.content: (row.fault, row.records) for row in parsed_df.collect()} == {
        text: expected_parse_result(text) for text in texts
    }
    files_df = create_df(
        spark, "text string, content binary", [(text, text.encode()) for text in texts]
    )
    rows_by_text = {text: [] for text in texts}
    for row in explode_csv_records(files_df, ["a", "b"], keep=["text"]).collect():
        rows_by_text[row.text].append(row)
    for text, actual in rows_by_text.items():
        fault, records = expected_parse_result(text)
        if fault:
            assert any(row.fault for row in actual)
        else:
            assert [(row.a, row.b, row.fault) for row in actual] == [
                (a or None, b or None, None) for a, b in records
            ]


def test_long_files_and_fields_are_not_truncated(spark):
    long_field = 'x""\n' * 100_000
    text = f'a,b\n"{long_field}",1\n' + "1,2\n" * 20_000
    (records,) = (
        parse_csv_files(create_df(spark, "content string", [(text,)]), ["a", "b"])
        .select("records")
        .first()
    )
    assert (len(records), records[0].a) == (20_001, long_field.replace('""', '"'))


def test_daily_file_round_trip_preserves_records(spark, inbox):
    rng = Random(2)
    fragments = [
        "x",
        "é🌴",
        " ",
        "\t",
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "\ufeff",
        "'",
        "\0",
    ]
    records = [
        (
            n,
            day(2 + n % 2),
            *(generate_malformed_csv(rng, fragments, 5) or None for _ in range(5)),
        )
        for n in range(1500)
    ]
    archived_df = create_df(spark, schemas.COMPANY_RECORDS, records)
    deliver_daily_files(spark, write_daily_files(archived_df), str(inbox))
    actual_df = read_daily_csv(
        spark, find_daily_files(spark, str(inbox), [day(2), day(3)])
    )
    assert rows(actual_df) == rows(
        archived_df.selectExpr("ds", *COMPANY_FILE_COLUMNS, "string(NULL)")
    )


def test_columns_are_resolved_from_each_file_header(spark, inbox):
    write_company_file(inbox, 2, '1,"1, Rue\nHaute",Nice, 06000,{ds}', "", "2,short")
    write_company_file(
        inbox,
        3,
        "01000,x,Bourg,3,a,{ds},other\r",
        header='\ufeffzip,note,"city",id,address,created_at,city\r',
    )
    actual_df = read_daily_csv(
        spark, find_daily_files(spark, str(inbox), [day(2), day(3), day(4)])
    )
    assert rows(actual_df) == multiset(
        (day(2), "1", "1, Rue\nHaute", "Nice", " 06000", "2024-01-02", None),
        (day(2), "2", "short", None, None, None, None),
        (day(3), "3", "a", "Bourg", "01000", "2024-01-03", None),
    )


def test_invalid_record_rejects_only_its_own_file(warehouse, inbox):
    valid = "1,a,b,c,{ds}"
    write_company_file(inbox, 1, valid, "2,a,b,c,{ds}")
    write_company_file(inbox, 2)
    write_company_file(inbox, 3, valid, " 01,a,b,c,{ds}")
    write_company_file(inbox, 4, valid, "2,a,b,c,2024-1-4", "3,a,b,c,")
    write_company_file(inbox, 5, valid, "NA,a,b,c,{ds}", "2.0,a,b,c,{ds}")
    write_company_file(inbox, 6, valid, "2,a,b,c,{ds},more")
    write_company_file(inbox, 7, "1,a,b,{ds}", header="id,address,city,created_at")
    (inbox / "2024-01-08.csv").touch()
    write_company_file(inbox, 9, '1,"a,b,c,{ds}', "2,a,b,c,{ds}")
    write_company_file(
        inbox,
        10,
        '1,b,c,{ds},"a',
        "2,b,c,{ds},a",
        header="id,city,zip,created_at,address",
    )
    write_company_file(
        inbox, 11, "1,b,c,{ds},a,", header="id,city,zip,created_at,address"
    )
    write_company_file(
        inbox,
        12,
        '1,b,c,{ds},"a,',
        ',,,,,"',
        "",
        "2,b,c,{ds}",
        header="id,city,zip,created_at,address",
    )
    deliveries = load_and_validate_daily_files(
        warehouse, [day(day_number) for day_number in range(1, 14)]
    )
    assert {ds.day: delivery.reason for ds, delivery in deliveries.items()} == {
        1: None,
        2: None,
        3: "duplicate_id (2)",
        4: "wrong_date (2)",
        5: "invalid_id (1), missing_id (1)",
        6: "malformed (1)",
        7: "missing_column (1)",
        8: "empty (1)",
        9: "malformed (1)",
        10: "malformed (1)",
        11: "malformed (1)",
        12: None,
    }


@pytest.mark.parametrize("streamed", [False, True])
def test_batch_and_streaming_jobs_parse_files_strictly(warehouse, inbox, streamed):
    files = {
        "2024-01-02.csv/a": f"{HEADER}\n1,a,Nice,06000,2024-01-02\n".encode(),
        "2024-01-02.csv/b": b"id,address,zip,city,created_at\n2,a,75001,Paris,2024-01-02\n",
        "2024-01-03.csv": b"id,address,zip,created_at,city\n3,a,64000,2024-01-03,Pau\r\n",
        "2024-01-04.csv": f"{HEADER}\r\n4,a,Pau,1,2024-01-04\n5,a,Pau,1,2024-01-04\r\n".encode(),
        "2024-01-05.csv": f"{HEADER}\n6,a,Évry,1,2024-01-05\n".encode("latin-1"),
        "2024-01-06.csv": b"\n" * 70_000
        + f"{'x' * 70_000},{HEADER}\n,7,a,Évry,1,2024-01-06".encode(),
        "2024-01-07.csv": b"",
        "2024-01-08.csv": b"id,city\n",
    }
    for name, content in files.items():
        (inbox / name).parent.mkdir(exist_ok=True)
        (inbox / name).write_bytes(content)
    if streamed:
        stream_upsert(warehouse).awaitTermination()
        rejected = rows(rejected_files(warehouse).read())
    else:
        outcomes = upsert_daily_files(
            warehouse, [day(day_number) for day_number in range(2, 9)]
        )
        rejected = multiset(
            *((outcome.ds, outcome.reason) for outcome in outcomes if outcome.reason)
        )
    assert rows(warehouse.companies.read(), "id", "city", "zip") == multiset(
        (1, "Nice", "06000"),
        (2, "Paris", "75001"),
        (3, "Pau", "64000"),
        (4, "Pau", "1"),
        (5, "Pau", "1"),
        (7, "Évry", "1"),
    )
    assert rejected == multiset(
        (day(5), "bad_encoding (1)"),
        (day(7), "empty (1)"),
        (day(8), "missing_column (1)"),
    )
    assert (
        list_company_files(warehouse.spark, str(inbox))
        .filter(f"header = '{'x' * 70_000},{HEADER}'")
        .count()
        == 1
    )


def test_uploads_are_validated_from_raw_bytes_and_applied_by_date_then_id(
    spark, warehouse
):
    def make_upload(
        day_number: int, *records: str, encoding: str = "utf-8"
    ) -> tuple[str, bytes]:
        return f"{day(day_number)}.csv", "\n".join((HEADER, *records)).replace(
            "{ds}", str(day(day_number))
        ).encode(encoding)

    uploads = {
        1: make_upload(3, "1,last,NA,NA,{ds}\r", "2,first,Pau,,{ds}"),
        2: make_upload(3, "2,second,Pau,,{ds}", "3,only,Pau,1,{ds}"),
        3: make_upload(2, "1,early,Nice,1,{ds}"),
        4: make_upload(4, "1,a,Évry,1,{ds}", encoding="latin-1"),
        5: make_upload(4, "1,a,b,1,{ds}", "01,a,b,1,{ds}"),
        6: make_upload(4),
        7: ("notes.txt", HEADER.encode()),
        8: ("2024-01-04.csv", b""),
    }
    uploads_df = create_df(
        spark,
        "upload_id long, file_name string, content binary",
        [(key, *file) for key, file in uploads.items()],
    )
    rejected = rows(ingest_uploads(warehouse, uploads_df), "upload_id", "reason")
    assert rejected == multiset(
        (4, "bad_encoding"), (5, "duplicate_id"), (7, "bad_name"), (8, "empty")
    )
    assert rows(warehouse.companies.read()) == multiset(
        (1, "last", None, "NA", day(2), day(3)),
        (2, "second", "Pau", None, day(3), day(3)),
        (3, "only", "Pau", "1", day(3), None),
    )


def test_empty_stored_upload_is_reported(spark, warehouse, tmp_path):
    contents = {
        1: b"id,address,city,zip,created_at\r\n7,,Pau,01000,2024-01-02",
        2: b"",
        -3: b"\xff",
    }
    for upload_id, content in contents.items():
        upload_dir = tmp_path / "uploads" / f"upload_id={upload_id}"
        upload_dir.mkdir(parents=True)
        (upload_dir / "file").write_bytes(content)
    receipts_df = create_df(
        spark,
        "upload_id long, file_name string",
        [(key, "2024-01-02.csv") for key in contents],
    )
    rejected_df = ingest_uploads(
        warehouse, read_uploads(receipts_df, str(tmp_path / "uploads"))
    )
    assert rows(rejected_df, "upload_id", "reason") == multiset(
        (2, "empty"), (-3, "bad_encoding")
    )
    assert rows(warehouse.companies.read()) == multiset(
        (7, None, "Pau", "01000", day(2), None)
    )


def write_upload_files(upload_root, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (upload_root / name).parent.mkdir(parents=True, exist_ok=True)
        (upload_root / name).write_bytes(content)
    return str(upload_root)


def test_mounted_uploads_skip_driver_listing_and_keep_partition_count_constant(
    spark, tmp_path
):
    partition_counts = []
    for count in (40, 800):
        upload_root = write_upload_files(
            tmp_path / str(count),
            {f"upload_id={key}/file": b"%d" % key for key in range(count)},
        )
        uploads_df = read_uploads(spark.range(count).toDF("upload_id"), upload_root)
        assert uploads_df.inputFiles() == []
        assert rows(uploads_df) == multiset(
            *((key, b"%d" % key) for key in range(count))
        )
        partition_counts.append(uploads_df.rdd.getNumPartitions())
    assert partition_counts[0] == partition_counts[1] > 1
    assert "bytes_of" in get_executed_plan(
        uploads_df
    ) and "bytes_of" not in get_executed_plan(uploads_df.select("upload_id"))


def test_mounted_and_remote_storage_return_same_uploads(spark, tmp_path, monkeypatch):
    # Synthetic file contents; some are deliberately invalid UTF-8.
    files = {
        "upload_id=1/file": b"a\r\n\xff\x00",
        "upload_id=1/_SUCCESS": b"marker",
        "upload_id=1/.draft": b"hidden",
        "upload_id=1/next._COPYING_": b"unfinished",
        "upload_id=1/older/file": b"nested",
        "upload_id=-2/sent 1.csv": b"b",
        "upload_id=-2/blank": b"",
        "upload_id=3/file": b"",
        "upload_id=4": b"not a folder",
        "upload_id=6/first": b"c",
        "upload_id=6/second": b"d",
        "upload_id=7/file": b"without a receipt",
        "upload_id=None/file": b"without an id",
    }
    upload_root = write_upload_files(tmp_path / "our uploads", files)
    receipts_df = create_df(
        spark, "upload_id long", [(key,) for key in (1, -2, -2, 3, 4, 5, 6, None)]
    )
    expected = multiset(
        (1, b"a\r\n\xff\x00"),
        (-2, b"b"),
        (-2, b"b"),
        (3, b""),
        (4, b""),
        (5, b""),
        (6, b"c"),
        (6, b"d"),
        (None, b""),
    )
    assert rows(read_uploads(receipts_df, upload_root)) == expected
    monkeypatch.setattr(FileSystem, "qualified", lambda self, path: f"other:{path}")
    assert rows(read_uploads(receipts_df, upload_root)) == expected


def test_upload_root_missing_on_driver_or_executor_raises(spark, tmp_path, monkeypatch):
    receipts_df = create_df(spark, "upload_id long", [(1,)])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_uploads(receipts_df, str(tmp_path / "gone"))
    monkeypatch.setattr(FileSystem, "exists", lambda self, path: True)
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_uploads(receipts_df, str(tmp_path / "gone")).collect()


def test_missing_directory_raises_but_missing_file_does_not(spark, inbox):
    assert find_daily_files(spark, str(inbox), [day(2)]) == []
    with pytest.raises(FileNotFoundError):
        find_daily_files(spark, str(inbox / "gone"), [day(2)])
    with pytest.raises(FileNotFoundError):
        list_company_files(spark, str(inbox / "gone"))


def test_builds_arrival_calendar_from_directory_listing(spark, inbox):
    arrivals = {
        "2024-01-02.csv": 3,
        "2024-01-04.csv": 6,
        "2024-01-05.csv": 5,
        "notes.txt": 1,
    }
    for name, arrival_day in arrivals.items():
        (inbox / name).write_text("" if name == "2024-01-05.csv" else HEADER)
        os.utime(
            inbox / name,
            (0, datetime(2024, 1, arrival_day, 12, tzinfo=UTC).timestamp()),
        )
    calendar_df = build_arrival_calendar(list_company_files(spark, str(inbox)))
    assert rows(calendar_df, "ds", "status", "days_since_file") == multiset(
        (day(2), "on_time", 0),
        (day(3), "no_file", 1),
        (day(4), "late", 0),
        (day(5), "zero_byte", 0),
    )
