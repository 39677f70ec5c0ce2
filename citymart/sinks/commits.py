"""Commit log that records a table's versions. Every change is published through it.

New rows are written to a separate folder and become visible only once a commit record references it. The record
after version n can be created only once, so a commit is a compare-and-set: it fails unless the version the writer
read is still the latest. No locks are held, so a crashed run never blocks other writers.
"""

import json
from dataclasses import dataclass, field

from citymart.scratch import unique_name
from citymart.sources.files import FileSystem

_COMMIT_FILE = "commit.json"


class ConcurrentWriteError(RuntimeError):
    """Another run committed to the table after this run read it. That commit is intact; retry this run."""


@dataclass(frozen=True)
class Version:
    """A committed table version. ``label`` identifies what produced it, and ``state`` describes its files."""

    number: int
    label: str
    state: dict = field(compare=False, repr=False)


class CommitLog:
    def __init__(self, filesystem: FileSystem, location: str):
        self._filesystem = filesystem
        self._location = location
        self._known: dict[int, Version] = {}

    def latest(self) -> Version | None:
        """Return the latest version, if any. Numbers are contiguous, so an exponential search finds it quickly."""
        number, step = max(self._known, default=-1), 1
        while step:
            if self._filesystem.exists(self._record(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        return self.version(number) if number >= 0 else None

    def version(self, number: int) -> Version:
        if number not in self._known:
            record = json.loads(self._filesystem.read_text(self._record(number)))
            self._known[number] = Version(number, record["label"], record["state"])
        return self._known[number]

    def append(self, parent: Version | None, label: str, state: dict) -> Version:
        """Commit the version after ``parent``, or raise :class:`ConcurrentWriteError` if it already exists."""
        number = parent.number + 1 if parent else 0
        payload = json.dumps({"writer": unique_name(), "label": label, "state": state})
        if not self._filesystem.claim(
            self._record(number).rpartition("/")[0], _COMMIT_FILE, payload
        ):
            raise ConcurrentWriteError(
                f"another run has published version {number} of {self._location}"
            )
        self._known[number] = Version(number, label, state)
        return self._known[number]

    def _record(self, number: int) -> str:
        return f"{self._location}/_commits/{number:08d}/{_COMMIT_FILE}"
