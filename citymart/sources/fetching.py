"""Lines over HTTP: whole or by byte ranges, and across broken connections.

A fetch that breaks off goes on where it was, so no line is lost or comes twice. From a service that offers ranges
it asks for the rest. From any other it reads the start again, and makes sure that this is what it had before.
"""

import hashlib
import http.client
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus

CONNECTION_RETRIES = 5
CONNECT_TIMEOUT_SECONDS = 100
READ_TIMEOUT_SECONDS = 200
CHUNK_BYTES = 1024 * 1024

type Response = http.client.HTTPResponse
type Opener = Callable[[str, Mapping[str, str]], Response]

_CONNECTION_ERRORS = (OSError, http.client.HTTPException)


class SourceUnreachable(OSError):
    """The source did not answer, broke off, or changed while it was read. Trying again later may help."""

    @classmethod
    def caused(cls, error: Exception) -> bool:
        """Whether ``error`` is one, or reports one that was raised in a task."""
        return isinstance(error, cls) or f"{cls.__name__}: " in str(error)


@dataclass(frozen=True)
class Fetch:
    """The lines of ``url`` that begin in the bytes from ``start`` up to ``stop``; by default all of them.

    A range has the ``validator`` of the content that it is a part of.
    """

    url: str
    start: int = 0
    stop: int | None = None
    validator: str | None = None


def connect(url: str, headers: Mapping[str, str] | None = None) -> Response:
    request = urllib.request.Request(url, headers=dict(headers or {}))
    return urllib.request.build_opener(_Handler).open(
        request, timeout=CONNECT_TIMEOUT_SECONDS
    )


def connect_with_retries(
    attempt: Callable[[], Response], pause: Callable[[float], None] = time.sleep
) -> Response:
    """Connect, trying again after a failed connection. An HTTP error is an answer, and final."""
    for failures in range(CONNECTION_RETRIES):
        try:
            return attempt()
        except urllib.error.HTTPError:
            raise
        except OSError:
            pause(0.1 * 2**failures)
    return attempt()


def split_byte_ranges(
    url: str, range_bytes: int, opener: Opener = connect
) -> list[Fetch]:
    """``url`` cut into ranges; none unless the service offers ranges of content that it can identify."""
    with _wrap_connection_errors():
        try:
            response = connect_with_retries(
                partial(opener, url, {"Range": "bytes=0-0"})
            )
        except urllib.error.HTTPError as answer:
            if answer.code == HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE:
                return []
            raise
        with response:
            size = re.fullmatch(
                r"bytes 0-0/([0-9]+)", response.headers.get("Content-Range", "")
            )
            tag = response.headers.get("ETag", "W/")
            validator = (
                response.headers.get("Last-Modified") if tag.startswith("W/") else tag
            )
    starts = range(0, int(size[1]), range_bytes) if size and validator else []
    return [Fetch(url, start, start + range_bytes, validator) for start in starts]


def fetch_line_batches(fetch: Fetch, opener: Opener = connect) -> Iterator[list[bytes]]:
    """The lines of a fetch, a chunk at a time. What cannot be mended on the way is :class:`SourceUnreachable`."""
    # The byte before a range tells whether a line begins with it.
    first = max(fetch.start - 1, 0)
    with _wrap_connection_errors():
        yield from split_line_batches(
            _align_to_line_boundaries(
                _read_chunks_with_resume(fetch, first, opener), first, fetch
            )
        )


def read_chunks(response: Response) -> Iterator[bytes]:
    """The rest of a response. One that breaks off is an error."""
    while chunk := response.read(CHUNK_BYTES):
        yield chunk
    if getattr(response, "length", None):
        raise http.client.IncompleteRead(b"", response.length)


def split_line_batches(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    unfinished = b""
    for chunk in chunks:
        *lines, unfinished = (unfinished + chunk).split(b"\n")
        if lines:
            yield [line.removesuffix(b"\r") for line in lines]
    if unfinished:
        yield [unfinished]


def _align_to_line_boundaries(
    chunks: Iterable[bytes], position: int, fetch: Fetch
) -> Iterator[bytes]:
    """Of the bytes from ``position`` on, those of the lines that begin within the range."""
    has_begun = fetch.start == 0
    for chunk in chunks:
        end = (
            -1
            if fetch.stop is None
            else chunk.find(b"\n", max(fetch.stop - 1 - position, 0))
        )
        position += len(chunk)
        own = chunk if end < 0 else chunk[: end + 1]
        if not has_begun:
            _, has_begun, own = own.partition(b"\n")
        yield own
        if end >= 0:
            return


def _read_chunks_with_resume(
    fetch: Fetch, position: int, opener: Opener
) -> Iterator[bytes]:
    """The bytes from ``position`` to the end. It gives up after so many breaks in a row without a new byte."""
    delivered, breaks = hashlib.sha256(), 0
    while True:
        headers = (
            {"Range": f"bytes={position}-", "If-Range": fetch.validator}
            if fetch.validator
            else {}
        )
        with connect_with_retries(partial(opener, fetch.url, headers)) as response:
            try:
                if fetch.validator:
                    is_same = response.headers.get("Content-Range", "").startswith(
                        f"bytes {position}-"
                    )
                else:
                    is_same = _hash_prefix(response, position) == delivered.digest()
                if not is_same:
                    break
                for chunk in read_chunks(response):
                    delivered.update(chunk)
                    position, breaks = position + len(chunk), 0
                    yield chunk
                return
            except _CONNECTION_ERRORS:
                if (breaks := breaks + 1) > CONNECTION_RETRIES:
                    raise
    raise OSError("the content changed while it was being fetched")


def _hash_prefix(response: Response, size: int) -> bytes:
    digest = hashlib.sha256()
    while size:
        if not (chunk := response.read(min(size, CHUNK_BYTES))):
            raise http.client.IncompleteRead(b"", size)
        digest.update(chunk)
        size -= len(chunk)
    return digest.digest()


@contextmanager
def _wrap_connection_errors() -> Iterator[None]:
    try:
        yield
    except _CONNECTION_ERRORS as error:
        raise SourceUnreachable(repr(error)) from error


class _Handler(urllib.request.HTTPHandler, urllib.request.HTTPSHandler):
    """Gives a connection the read timeout once it stands; urllib has one timeout for both."""

    def do_open(self, http_class, request, **options):
        class Connection(http_class):
            def connect(self):
                super().connect()
                self.sock.settimeout(READ_TIMEOUT_SECONDS)

        return super().do_open(Connection, request, **options)
