"""A versioned output folder with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones. Here, each write goes to
a new subfolder and is committed by creating a marker file next to it. As a result, an interrupted
job leaves the old output intact, readers get snapshot isolation, and an output can be overwritten
by a query that reads from it. Nothing is ever deleted: ``superseded`` lists the paths a retention
policy may remove. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession

from catalytics.sources import files

_PREFIX = "commit-"
_MARKER = ".done"


class Commit(NamedTuple):
    """A completed write that either replaces all earlier commits or appends to them."""

    number: int
    replaces: bool
    folder: str


class VersionedFolder:
    """The commit history of an output path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commit(
        self,
        write_fn: Callable[[str], object],
        replaces: bool = True,
        number: int | None = None,
    ) -> Commit:
        """Call ``write_fn`` to populate a new subfolder, then mark it as committed.

        Commits are idempotent per ``number`` and write mode, so a stream can safely replay a batch.
        """
        if number is None:
            number = self.next_number()
        for commit in takewhile(lambda c: c.number >= number, self._newest_first()):
            if (commit.number, commit.replaces) == (number, replaces):
                return commit
        mode = "replace" if replaces else "append"
        folder = files.join(
            self.path, f"{_PREFIX}{number:08d}-{mode}-{uuid.uuid4().hex[:12]}"
        )
        write_fn(folder)
        files.write_text(self.spark, folder + _MARKER)
        return Commit(number, replaces, folder)

    def next_number(self) -> int:
        """Return the next commit number, starting at 0."""
        return next((latest.number + 1 for latest in self._newest_first()), 0)

    def live(self, before: int | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the one preceding commit ``before``."""
        commits = []
        for commit in self._newest_first():
            if before is None or commit.number < before:
                commits.append(commit)
                if commit.replaces:
                    break
        return commits[::-1]

    def current(self) -> list[Commit]:
        """Return the live commits, or raise ``MissingInputError`` if there are none."""
        live_commits = self.live()
        if not live_commits:
            raise files.MissingInputError("stored output", self.path)
        return live_commits

    def was_begun(self) -> bool:
        """Return whether any write was started at this path, even if it was never committed."""
        return bool(files.list_children(self.spark, self.path, f"{_PREFIX}*"))

    def superseded(self) -> list[str]:
        """List the markers and folders not needed by the current or previous snapshot.

        This includes folders orphaned by interrupted writes, once a later write has committed.
        """
        commits = sorted(self._newest_first())
        if not commits:
            return []
        retained = self.live(before=commits[-1].number)
        expired = [commit for commit in commits if retained and commit < retained[0]]
        started = set(
            map(self._parsed, files.list_children(self.spark, self.path, f"{_PREFIX}*"))
        )
        orphaned = sorted(
            c.folder for c in started - set(commits) if c.number <= commits[-1].number
        )
        return [
            commit.folder + suffix for commit in expired for suffix in (_MARKER, "")
        ] + orphaned

    def _newest_first(self) -> Iterator[Commit]:
        """Iterate lazily over commits, newest first, so callers need not parse the full history."""
        return map(
            self._parsed,
            files.iter_children_reversed(self.spark, self.path, f"{_PREFIX}*{_MARKER}"),
        )

    def _parsed(self, name: str) -> Commit:
        _, number, mode, _ = name.split("-")
        folder = files.join(self.path, name.removesuffix(_MARKER))
        return Commit(int(number), mode == "replace", folder)
