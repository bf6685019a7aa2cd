"""Members of the ZIP archives in a folder, each archive read by many tasks.

An archive is cut into byte ranges as a long text file would be. A task reads
the archive's directory, which lies at its end, and unpacks the members that
begin in its own range; so nobody lists members ahead, and no task holds a
whole archive. Many small archives share a task.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from bomlens.sources.workbooks import MEMBER_BYTES, MEMBER_SCHEMA, members_in

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Archive bytes a task reads, about.
RANGE_BYTES = 128 << 20
#: What opening an archive costs, in bytes read meanwhile.
OPEN_BYTES = 1 << 20


class StorageError(Exception):
    """The storage failed, not the archive: the task is to be run again."""


class _Reads:
    """A stored file whose failing reads are not taken for damage in it."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.seek, self.tell, self.seekable = file.seek, file.tell, file.seekable

    def read(self, n: int = -1) -> bytes:
        try:
            return self.file.read(None if n < 0 else n)
        except OSError as err:
            raise StorageError(str(err)) from err


@dataclass(frozen=True)
class ArchiveRange:
    """The members of one archive that begin from ``begin`` on and before
    ``end``; the last range of an archive has no end."""

    path: str
    archive: str
    begin: int
    end: int | None


@dataclass
class Share(InputPartition):
    """What one task reads."""

    ranges: list[ArchiveRange]


def shares(files: list[tuple[str, str, int]], range_bytes: int) -> list[Share]:
    """Tasks for (path, archive, size) files: large archives are cut, small
    ones share a task."""
    out, room = [], 0
    for path, archive, size in files:
        for begin in range(0, max(size, 1), range_bytes):
            last = begin + range_bytes >= size
            cost = OPEN_BYTES + min(range_bytes, size - begin)
            if not out or cost > room:
                out.append(Share([]))
                room = OPEN_BYTES + range_bytes
            out[-1].ranges.append(ArchiveRange(path, archive, begin, None if last else begin + range_bytes))
            room -= cost
    return out


class ZipFolderReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.path = options["path"]
        self.suffix = options.get("suffix", "")
        self.without = options.get("without") or None
        self.range_bytes = int(options.get("rangeBytes", RANGE_BYTES))
        self.zone = options.get("timeZone", "UTC")

    def partitions(self) -> list[Share]:
        storage, root = fs.FileSystem.from_uri(self.path)
        root = root.rstrip("/")
        found = storage.get_file_info(fs.FileSelector(root, recursive=True))
        files = [
            (f.path, f.path[len(root) + 1 :], f.size)
            for f in found
            if f.type == fs.FileType.File and f.extension == "zip" and not f.base_name.startswith((".", "_"))
        ]
        return shares(sorted(files), self.range_bytes)

    def read(self, partition: Share | None) -> Iterator[pa.RecordBatch]:
        storage, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        for part in partition.ranges if partition else []:
            with storage.open_input_file(part.path) as file:
                found = members_in(part.archive, _Reads(file), self.suffix, self.without, part.begin, part.end)
                for row in found:
                    rows.append(row)
                    held += len(row[5] or b"")
                    if held >= MEMBER_BYTES:
                        yield self._batch(rows)
                        rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        zone = ZoneInfo(self.zone)

        def placed(at: dt.datetime | None) -> dt.datetime | None:
            return at and at.replace(tzinfo=zone)

        archive, seq, path, modified, size, content, error = zip(*rows, strict=True)
        columns = {
            "archive": pa.array(archive, pa.string()),
            "member_seq": pa.array(seq, pa.int64()),
            "member_path": pa.array(path, pa.string()),
            "modified_at": pa.array([placed(m) for m in modified], pa.timestamp("us", tz="UTC")),
            "byte_size": pa.array(size, pa.int64()),
            "content": pa.array(content, pa.binary()),
            "read_error": pa.array(error, pa.string()),
        }
        return pa.RecordBatch.from_pydict(columns)


class ZipFolder(DataSource):
    """``spark.read.format("zip_members")``. Options: ``path`` (a folder),
    ``suffix`` and ``without`` (which members), ``rangeBytes``, ``timeZone``."""

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self) -> str:
        return MEMBER_SCHEMA

    def reader(self, schema) -> ZipFolderReader:
        return ZipFolderReader(self.options)


def read_members(
    spark: SparkSession,
    path: str,
    suffix: str = "",
    without: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """One row per member of every ``.zip`` file under the folder ``path``,
    as :func:`bomlens.sources.workbooks.archive_members` gives them;
    ``archive`` is the file's path within the folder. File times, which ZIP
    archives keep without a zone, are taken in the session's."""
    spark.dataSource.register(ZipFolder)
    return (
        spark.read.format("zip_members")
        .option("suffix", suffix)
        .option("without", without or "")
        .option("rangeBytes", range_bytes)
        .option("timeZone", spark.conf.get("spark.sql.session.timeZone"))
        .load(path)
    )
