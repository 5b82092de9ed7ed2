"""Table commit protocol for any storage system with atomic single-file writes.

Data is written to a hidden staging directory, which gets a commit marker recording its size and is
then renamed to ``commit=<number>-<token>``. Object stores rename file by file, in any order, and
may fail partway, so a commit is complete only when its size in bytes matches its marker. A table
has one writer at a time, so only the last commit can be incomplete. The next write marks it as
abandoned.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from tickfold.folder import Folder

COMMIT_PREFIX = "commit="

# Appended to the commit number of a full table snapshot, which supersedes all earlier commits.
_FULL_SUFFIX = ".full"


def number_of(name: str) -> int:
    """Extract the sequence number from a commit name."""
    return int(
        name.removeprefix(COMMIT_PREFIX).split("-")[0].removesuffix(_FULL_SUFFIX)
    )


def token_of(name: str) -> str:
    """Extract the write token from a commit name."""
    return name.split("-", 1)[1]


def contains_only_commits(entries: list[str]) -> bool:
    """Return whether every non-hidden directory entry is a commit."""
    return all(name.startswith((COMMIT_PREFIX, "_", ".")) for name in entries)


class CommitListing:
    """A point-in-time listing of the commits in a table directory."""

    def __init__(self, folder: Folder):
        entries = folder.names()
        if not contains_only_commits(entries):
            raise ValueError(f"{folder.path} holds files that this table did not write")
        self._folder = folder
        self._begun = [name for name in entries if name.startswith(COMMIT_PREFIX)]
        entry_set = set(entries)
        self.abandoned = [
            name for name in self._begun if _abandoned_commit_name(name) in entry_set
        ]
        self.complete = [
            name
            for name in self._begun
            if _abandoned_commit_name(name) not in entry_set
        ]
        last_is_incomplete = self.complete and not self._is_sealed(self.complete[-1])
        self.unfinished = self.complete.pop() if last_is_incomplete else None

    def current(self) -> list[str]:
        """Return the active commits, starting from the latest full snapshot if there is one."""
        full_indices = (
            i
            for i, name in enumerate(self.complete)
            if name.split("-")[0].endswith(_FULL_SUFFIX)
        )
        return self.complete[max(full_indices, default=0) :]

    def superseded(self) -> list[str]:
        """Return the replaced and abandoned commits, which new readers no longer need."""
        return sorted(set(self._begun) - {*self.current(), self.unfinished})

    @contextmanager
    def adding(self, token: str, full: bool = False) -> Iterator[tuple[str, str]]:
        """Yield the next commit's name and staging path, then commit if the block succeeds."""
        if self.unfinished:
            self._folder.write_text(_abandoned_commit_name(self.unfinished), "")
        number = number_of(self._begun[-1]) + 1 if self._begun else 0
        name = f"{COMMIT_PREFIX}{number:010d}{_FULL_SUFFIX if full else ''}-{token}"
        with self._folder.staged(name) as staging_name:
            yield name, f"{self._folder.path}/{staging_name}"
            self._folder.write_text(self._seal(staging_name), "")

    def _seal(self, name: str) -> str:
        return f"{name}/_holds-{self._folder.size_of(name)}-bytes"

    def _is_sealed(self, name: str) -> bool:
        return self._folder.holds(self._seal(name))


def _abandoned_commit_name(name: str) -> str:
    return f"_abandoned-{number_of(name)}"
