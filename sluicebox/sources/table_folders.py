"""Versioned folder layout of a table. Each write uses a new folder, so no file is overwritten.

    000002-<write id>/         a version: a full snapshot of the table
    updates-000002/000001/     an update: partitions added to or replaced in that version

A folder is committed once Spark has written its ``_SUCCESS`` marker.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame

from sluicebox.session import WRITE_SETTINGS, session_settings
from sluicebox.sources.storage import Storage

WRITE_OPTIONS = {
    "timeZone": "UTC",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
METADATA_FILE = "_label.json"
VERSION_NAME_PATTERN = re.compile(r"(?:^|/)([0-9]{6,})-([A-Za-z][^/]*)/?$")


@dataclass(frozen=True)
class FolderMetadata:
    """Sidecar metadata: a folder's schema (even if empty), partitioning and append write id."""

    columns: str
    partition_by: Sequence[str]
    appended: str | None = None


class TableFolders:
    """Manages a table's version and update folders under ``root``."""

    def __init__(self, storage: Storage, root: str, file_format: str) -> None:
        self._storage = storage
        self._root = root
        self._file_format = file_format

    def versions(self) -> list[str]:
        """List all version folders, committed or not, oldest first."""
        names = filter(
            VERSION_NAME_PATTERN.search, self._storage.matching(self._root, "[0-9]*")
        )
        return [f"{self._root}/{name}" for name in sorted(names, key=version_parts)]

    def new_version(self, write_id: str) -> str:
        """Return the folder path for the next version."""
        latest_number = max(
            (version_parts(version)[0] for version in self.versions()), default=0
        )
        return f"{self._root}/{latest_number + 1:06d}-{write_id}"

    def updates(self, version: str, skip: int = 0) -> Iterator[str]:
        """Yield a version's updates, committed or not, oldest first, omitting the first ``skip``."""
        folders = (self.update(version, number) for number in count(skip + 1))
        return takewhile(self._storage.exists, folders)

    def update(self, version: str, number: int) -> str:
        """Return the folder path for a version's update ``number`` (1-based)."""
        return f"{self._updates_of(version)}/{number:06d}"

    def write(
        self,
        folder: str,
        df: DataFrame,
        label: FolderMetadata,
        required_partitions: Sequence[str] = (),
    ) -> None:
        """Write data and metadata to a new folder, creating ``required_partitions`` even if empty."""
        self._storage.write_text(f"{folder}/{METADATA_FILE}", json.dumps(asdict(label)))
        for partition in required_partitions:
            self._storage.make_folder(f"{folder}/{partition}")
        with session_settings(df.sparkSession, WRITE_SETTINGS):
            writer = df.write.partitionBy(*label.partition_by)
            writer.save(folder, self._file_format, "append", **WRITE_OPTIONS)

    def is_finished(self, folder: str) -> bool:
        """Return whether the folder has a ``_SUCCESS`` marker."""
        return self._storage.exists(f"{folder}/_SUCCESS")

    def label(self, folder: str) -> FolderMetadata:
        """Read the metadata of a committed folder."""
        return FolderMetadata(
            **json.loads(self._storage.read_text(f"{folder}/{METADATA_FILE}"))
        )

    def partitions(self, folder: str, partition_by: Sequence[str]) -> list[str]:
        """List the partitions in a folder as relative paths of the form ``key=value/...``."""
        return (
            self._storage.matching(folder, "/".join(["*=*"] * len(partition_by)))
            if partition_by
            else []
        )

    def superseded(self, current_version: str) -> list[str]:
        """List older versions, their updates, and the replaced partitions of ``current_version``."""
        older_versions = [
            version
            for version in self.versions()
            if version_parts(version) < version_parts(current_version)
        ]
        superseded_paths = [
            *older_versions,
            *filter(self._storage.exists, map(self._updates_of, older_versions)),
        ]
        partition_by = self.label(current_version).partition_by
        folder_by_partition = {}
        for folder in filter(
            self.is_finished, [current_version, *self.updates(current_version)]
        ):
            for partition in self.partitions(folder, partition_by):
                if partition in folder_by_partition:
                    superseded_paths.append(
                        f"{folder_by_partition[partition]}/{partition}"
                    )
                folder_by_partition[partition] = folder
        return superseded_paths

    def _updates_of(self, version: str) -> str:
        return f"{self._root}/updates-{version_parts(version)[0]:06d}"


def version_parts(folder: str) -> tuple[int, str | None]:
    """Parse the number and write id from a version path; return ``(0, None)`` for other paths."""
    match = VERSION_NAME_PATTERN.search(folder)
    return (int(match[1]), match[2]) if match else (0, None)
