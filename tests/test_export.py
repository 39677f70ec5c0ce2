import http.client
import io
import socket
import urllib.error
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from citymart import schemas
from citymart.jobs.listings import refresh_listings
from citymart.plans.listings.exports import find_line_violations
from citymart.sinks.landing import land_ndjson, read_landed_lines
from citymart.sources import fetching
from citymart.sources.export import resolve_export_uris, read_export
from citymart.sources.fetching import (
    Fetch,
    SourceUnreachable,
    connect,
    fetch_line_batches,
    split_line_batches,
    read_chunks,
    connect_with_retries,
)
from citymart.sources.files import FileSystem
from tests.support import (
    multiset,
    day,
    create_df,
    make_listing_line,
    get_executed_plan,
    rows,
)

# Placeholder URL; no requests are sent to it.
URL = "http://listings.invalid/exports/jsonl"


class FakeSocket:
    """A socket stub that returns a fixed response and records timeouts."""

    def __init__(self, response: bytes):
        self.response, self.timeouts = response, []

    def makefile(self, mode):
        return io.BytesIO(self.response)

    def settimeout(self, seconds):
        self.timeouts.append(seconds)

    def setsockopt(self, *args): ...

    def sendall(self, data): ...

    def close(self): ...


@pytest.fixture
def answer_with(monkeypatch):
    monkeypatch.setenv("no_proxy", "*")

    def patch_socket(response: bytes) -> FakeSocket:
        fake_socket = FakeSocket(response)
        monkeypatch.setattr(
            socket,
            "create_connection",
            lambda address, timeout, *_: fake_socket.settimeout(timeout) or fake_socket,
        )
        return fake_socket

    return patch_socket


def test_country_is_sent_as_query_parameter(spark):
    (url,) = resolve_export_uris(spark, URL + "?day={ds}", day(2), "France")
    assert parse_qs(urlsplit(url).query) == {
        "day": ["2024-01-02"],
        "refine": ['column_19:"France"'],
        "limit": ["-1"],
        "timezone": ["UTC"],
        "use_labels": ["false"],
        "epsg": ["4326"],
    }


@pytest.mark.parametrize(("failures", "succeeds"), [(0, True), (5, True), (6, False)])
def test_failed_connection_is_retried_up_to_five_times(failures, succeeds):
    attempts = []

    def try_connect():
        attempts.append(len(attempts))
        if len(attempts) <= failures:
            raise urllib.error.URLError("refused")
        return io.BytesIO(b"line")

    if succeeds:
        assert (
            connect_with_retries(try_connect, pause=lambda seconds: None).read()
            == b"line"
        )
    else:
        with pytest.raises(urllib.error.URLError):
            connect_with_retries(try_connect, pause=lambda seconds: None)
    assert len(attempts) == min(failures + 1, 6)


def test_applies_connect_and_read_timeouts(answer_with):
    fake_socket = answer_with(b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\na\r\nb\n")
    assert list(split_line_batches(read_chunks(connect(URL)))) == [[b"a", b"b"]]
    assert fake_socket.timeouts == [100, 200]


def test_http_error_is_not_retried(answer_with):
    answer_with(b"HTTP/1.1 503 Busy\r\nContent-Length: 0\r\n\r\n")
    with pytest.raises(urllib.error.HTTPError):
        connect_with_retries(lambda: connect(URL), pause=pytest.fail)


@pytest.mark.parametrize(
    "rest",
    [b"Content-Length: 50\r\n\r\na\nb", b"Transfer-Encoding: chunked\r\n\r\n9\r\na\nb"],
)
def test_truncated_response_raises(answer_with, rest):
    answer_with(b"HTTP/1.1 200 OK\r\n" + rest)
    with pytest.raises(http.client.IncompleteRead):
        list(split_line_batches(read_chunks(connect(URL))))
    with pytest.raises(SourceUnreachable):
        list(fetch_line_batches(Fetch(URL)))


def test_lines_are_reassembled_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(fetching, "CHUNK_BYTES", 3)
    batches = split_line_batches(
        read_chunks(io.BytesIO("un é long\r\n\nlast".encode()))
    )
    lines = [line for batch in batches for line in batch]
    assert lines == ["un é long".encode(), b"", b"last"]


def test_mirror_files_and_directories_use_native_spark_reader(spark, tmp_path):
    files = {
        "2024-01-02/France/a": "1\r\n2\n",
        "2024-01-02/France/b c": "é",
        "2024-01-02/Spain/a": "4",
        "2024-01-04/France": "5",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    lines_df = read_export(
        spark, [f"{tmp_path}/{{ds}}/{{country}}"], [day(2), day(3), day(4)], "France"
    )
    assert rows(lines_df) == multiset(
        (day(2), "1"), (day(2), "2"), (day(2), "é"), (day(4), "5")
    )
    assert "Arrow" not in get_executed_plan(lines_df)
    with pytest.raises(SourceUnreachable):
        read_export(spark, [f"{tmp_path}/gone/{{ds}}"], [day(2)], "France")


def test_reads_mirror_on_non_local_filesystem(spark, tmp_path):
    (tmp_path / "2024-01-02").write_text("1\n2\n")
    spark.conf.set("fs.viewfs.mounttable.mirror.link./exports", tmp_path.as_uri())
    lines_df = read_export(
        spark, ["viewfs://mirror/exports/{ds}"], [day(2), day(3)], "France"
    )
    assert rows(lines_df) == multiset((day(2), "1"), (day(2), "2"))


def test_landing_overwrites_partition_and_failed_fetch_publishes_nothing(
    spark, tmp_path
):
    root = str(tmp_path / "landing")

    def create_lines_df(*records):
        return create_df(spark, "ds date, line string", list(records))

    initial_paths = land_ndjson(
        create_lines_df((day(2), "old"), (day(3), "a\r\nb"), (day(4), "kept")),
        root,
        [day(2), day(3), day(4)],
    )
    assert initial_paths[day(2)] == f"{root}/20240102"
    assert land_ndjson(
        create_lines_df((day(2), "new"), (day(2), "new")), root, [day(2), day(4)]
    ) == {day(2): initial_paths[day(2)]}

    failing_df = create_lines_df((day(2), "x"), (day(5), "x")).withColumn(
        "line", expr("if(day(ds) = 5, raise_error('lost'), line)")
    )
    with pytest.raises(PySparkException):
        land_ndjson(failing_df.repartition(2), root, [day(2), day(5)])
    landing_dirs = [str(path) for path in Path(root).glob("2*")]
    assert rows(read_landed_lines(spark, landing_dirs)) == multiset(
        ("20240102", "new"),
        ("20240102", "new"),
        ("20240103", "a  b"),
        ("20240104", "kept"),
    )


@pytest.mark.parametrize(
    ("moves_done", "survivor"), [(0, "old"), (1, "old"), (2, "new")]
)
def test_interrupted_partition_overwrite_leaves_one_complete_version(
    spark, tmp_path, monkeypatch, moves_done, survivor
):
    root = str(tmp_path / "landing")
    original_move = FileSystem.move
    completed_moves = []

    def land_lines(*lines):
        return land_ndjson(
            create_df(
                spark, "ds date, line string", [(day(2), line) for line in lines]
            ),
            root,
            [day(2)],
        )

    def move_until_interrupted(filesystem, source, target):
        if target.endswith("/20240102"):
            if len(completed_moves) == moves_done:
                raise InterruptedError
            completed_moves.append(target)
        original_move(filesystem, source, target)

    landing_dir = land_lines("old")[day(2)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "move", move_until_interrupted)
        land_lines("new")
    assert land_lines() == {}
    assert rows(read_landed_lines(spark, [landing_dir]), "line") == multiset(
        (survivor,)
    )
    assert rows(
        read_landed_lines(spark, [land_lines("newest")[day(2)]]), "line"
    ) == multiset(("newest",))


@pytest.mark.parametrize("partitions", [1, 5])
def test_load_rejects_exactly_the_days_with_blocking_violations(
    spark, new_warehouse, partitions
):
    valid_line = make_listing_line(1)
    # Synthetic export lines; some are deliberately malformed.
    lines_by_day = {
        2: [valid_line, valid_line.replace(",", ",\r\n") + "\n"],
        3: [valid_line, valid_line.replace("Paris", "A\nB")],
        4: ["\ufeff" + valid_line, valid_line],
        5: ["\ufeff" + valid_line, "\ufeff\ufeff" + valid_line],
        6: [valid_line.replace("Paris", 'A\\"\\nB\ufeff')],
    }
    records = [
        (10 * ds + n, day(ds), "France", line)
        for ds, lines in lines_by_day.items()
        for n, line in enumerate(lines)
    ]
    exports_df = create_df(spark, schemas.LISTING_EXPORTS, records).repartition(
        partitions
    )
    warehouse = new_warehouse(
        export=SimpleNamespace(read=lambda *_: exports_df.select("ds", "line"))
    )
    outcomes = refresh_listings(warehouse, list(map(day, lines_by_day)))
    blocked_days = {
        ds for ds, in rows(find_line_violations(exports_df).filter("blocks_load"), "ds")
    }
    assert (
        {outcome.ds for outcome in outcomes if outcome.status == "rejected"}
        == blocked_days
        == {day(3), day(4), day(5)}
    )
    landed_df = read_landed_lines(
        spark, [str(path) for path in Path(warehouse.settings.landing_root).glob("2*")]
    )
    assert rows(landed_df, "line") == multiset(
        *((line.replace("\r", " ").replace("\n", " "),) for *_, line in records)
    )
