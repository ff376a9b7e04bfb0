"""Fault injection helpers for failing a job just before a commit and corrupting its input files."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from stepwell.sources.files import Folder


@contextmanager
def stop_before_commit(table: str, after: int = 0):
    """Fail the job between writing the data files and the commit marker of a directory with `table` in its path.

    The first `after` matching commits succeed.
    """
    original_mark, commit_attempts = Folder.mark, []

    def mark_or_fail(folder: Folder, name: str) -> None:
        if table in folder.path.split("/"):
            commit_attempts.append(name)
            if len(commit_attempts) > after:
                raise RuntimeError("stopped for the test")
        original_mark(folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "mark", mark_or_fail)
        yield


def corrupt_file(path: Path) -> None:
    """Overwrite a file with zeros, preserving its size and timestamps, so tests can verify it is not read again."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
