"""Directory operations and a sequential commit log for any file system that Spark can write to."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_LOG = "_log"
_LABELS = "_labels"
_NOTES = "_notes.json"


class Folder:
    """A directory accessed through the Hadoop ``FileSystem`` API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def locate(self) -> tuple[JavaObject, JavaObject]:
        """Return the directory's Hadoop ``FileSystem`` and ``Path``."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def create(self) -> None:
        """Create the directory and any missing parents."""
        file_system, path = self.locate()
        file_system.mkdirs(path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        file_system, path = (self / name).locate()
        return file_system.exists(path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory."""
        file_system, path = (self / name).locate()
        stream = file_system.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str | None:
        """Read a small text file from the directory, or return None if it does not exist."""
        file_system, path = (self / name).locate()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not exist yet."""
        (file_system, path), (_, target_path) = self.locate(), target.locate()
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def children(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        file_system, pattern = (self / "*").locate()
        return sorted(
            status.getPath().getName()
            for status in file_system.globStatus(pattern) or ()
        )


@dataclass(frozen=True)
class Commit:
    """A completed write, with its subdirectory name (which sorts in commit order) and writer-supplied label."""

    name: str
    label: str | None
    folder: Folder

    @cached_property
    def notes(self) -> Any:
        """Return the writer's metadata. It is stored in the commit directory, so retention jobs delete both."""
        return json.loads(self.folder.read_text(_NOTES) or "null")


def get_latest_commit(folder: Folder) -> Commit | None:
    """Return the latest commit, if any, ignoring in-progress and aborted writes."""
    return _read_log_entry(folder, _count_commits(folder) - 1)


def find_commit_by_label(folder: Folder, label: str | None) -> Commit | None:
    """Return the latest commit with the given label, if any."""
    commit_number = label and (folder / _LABELS).read_text(_label_filename(label))
    candidate = _read_log_entry(folder, int(commit_number)) if commit_number else None
    return candidate if candidate and candidate.label == label else None


def commit(
    folder: Folder, operation: str, label: str | None, write_fn: Callable[[str], Any]
) -> Commit:
    """Call ``write_fn`` on a new subdirectory, save any metadata it returns, then publish it with one log entry.

    Published data is never modified, so a failure at any point leaves all earlier commits intact. Concurrent
    writers to the same directory are not supported.
    """
    commit_number, attempt = _count_commits(folder), 0
    if label:
        (folder / _LABELS).write_text(_label_filename(label), str(commit_number))
    suffix = f"{operation}-{label}" if label else operation
    name = f"commit={commit_number:010d}-{suffix}"
    while folder.holds(name):
        attempt += 1
        name = f"commit={commit_number:010d}.{attempt}-{suffix}"
    if (metadata := write_fn((folder / name).path)) is not None:
        (folder / name).write_text(_NOTES, json.dumps(metadata))
    log_folder = folder / _LOG
    temp_filename = f"{uuid.uuid4().hex}.draft"
    log_folder.write_text(temp_filename, json.dumps([name, label]))
    (log_folder / temp_filename).move_to(
        log_folder / _log_entry_filename(commit_number)
    )
    return Commit(name, label, folder / name)


def _log_entry_filename(commit_number: int) -> str:
    return f"{commit_number:010d}.json"


def _label_filename(label: str) -> str:
    if not _LABEL_PATTERN.fullmatch(label):
        raise ValueError(
            f"a label may hold only letters, digits, '_', '.' and '-', not {label!r}"
        )
    return f"{label}.txt"


def _read_log_entry(folder: Folder, commit_number: int) -> Commit | None:
    entry = (folder / _LOG).read_text(_log_entry_filename(commit_number))
    if entry is None:
        return None
    name, label = json.loads(entry)
    return Commit(name, label, folder / name)


def _count_commits(folder: Folder) -> int:
    """Count commits by binary search. Commit numbers are contiguous, so no directory listing is needed."""

    def is_unused(commit_number: int) -> bool:
        return not (folder / _LOG).holds(_log_entry_filename(commit_number))

    upper_bound = 0
    while not is_unused(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(range(upper_bound), True, (upper_bound + 1) // 2, key=is_unused)
