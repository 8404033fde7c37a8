"""Release archives (ZIP) expanded in parallel across their members.

Archives held in a binary column are cut into their packed members, which is no more than copying
bytes; the members are then spread over all tasks and unpacked there. Archives that are files may be
of any size: only their directories are read first, then every task reads byte ranges of its own.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.sources.deflate64 import inflate64

DEFLATE64 = 9
_PACKED = "member string, index int, n_bytes bigint, crc bigint, method int, packed binary"
_PACKED_KINDS = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
# Packed bytes sent on at a time, so that an archive is not held a second time as a whole.
_SEND_BYTES = 4 << 20
# Where a member's packed bytes are: its local header starts at `start`, NULL if it can't be read.
_PLACES = "member string, index int, n_bytes bigint, crc bigint, method int, start bigint, packed_bytes bigint"
# Members that start within one such stretch of a file are read by one task, in order.
RANGE_BYTES = 32 << 20
# The most that one binary value holds.
_MAX_VALUE = (1 << 31) - 1


def _directory(stream: BinaryIO) -> list[zipfile.ZipInfo] | None:
    """The entries of an archive; None if it has no readable directory."""
    try:
        return zipfile.ZipFile(stream).infolist()
    except (zipfile.BadZipFile, ValueError, struct.error, UnicodeDecodeError, NotImplementedError):
        return None


def _members(content: bytes | None) -> Iterator[tuple]:
    """One entry for the archive itself, without a name and with packed bytes only if its directory
    can be read, then one for each file in it."""
    infos = _directory(io.BytesIO(content or b""))
    if infos is None:
        yield None, -1, 0, 0, zipfile.ZIP_STORED, None
        return
    yield None, -1, 0, 0, zipfile.ZIP_STORED, b""
    for i, info in enumerate(infos):
        if info.is_dir():
            continue
        header = content[info.header_offset:info.header_offset + 30]
        packed = None
        if len(header) == 30 and header.startswith(b"PK\x03\x04") and not info.flag_bits & 1:
            start = info.header_offset + 30 + sum(struct.unpack("<HH", header[26:]))
            packed = content[start:start + info.compress_size]
        yield info.filename, i, info.file_size, info.CRC, info.compress_type, packed


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, contents = batch.drop_columns(["content"]), batch.column("content")

        def sent(at: int, rows: list[tuple]) -> pa.RecordBatch:
            own = keys.take(pa.array([at] * len(rows)))
            parts = [pa.array(c, k) for c, k in zip(zip(*rows), _PACKED_KINDS)]
            names = [c.split()[0] for c in _PACKED.split(", ")]
            return pa.RecordBatch.from_arrays([*own.columns, *parts], [*own.schema.names, *names])

        for at in range(len(batch)):
            rows, held = [], 0
            for row in _members(contents[at].as_py()):
                rows.append(row)
                held += len(row[-1] or b"")
                if held >= _SEND_BYTES:
                    yield sent(at, rows)
                    rows, held = [], 0
            if rows:
                yield sent(at, rows)


def unpack(method: int, packed: bytes | None, size: int, crc: int) -> bytes | None:
    """The bytes of a member; None unless they have the recorded size and checksum."""
    try:
        if packed is None:
            return None
        if method == zipfile.ZIP_STORED:
            data = packed
        elif method == zipfile.ZIP_DEFLATED:
            data = zlib.decompressobj(-zlib.MAX_WBITS).decompress(packed, size + 1)
        elif method == DEFLATE64:
            data = inflate64(packed, size)
        else:
            return None
    except (ValueError, IndexError, zlib.error):
        return None
    return data if len(data) == size and zlib.crc32(data) == crc else None


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.drop_columns(["method", "packed"])
        for at in range(len(batch)):
            method, packed, size, crc = (batch.column(c)[at].as_py() for c in ("method", "packed", "n_bytes", "crc"))
            own = keys.slice(at, 1)
            yield own.append_column("content", pa.array([unpack(method, packed, size, crc)], pa.binary()))


def _schema(df: DataFrame, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), more])


def expand_archives(archives: DataFrame) -> DataFrame:
    """archives(content, ...) -> the other columns with member, index, n_bytes, crc and content of
    every file in every archive.

    `content` is NULL for a member that does not unpack to its recorded size and checksum. Each
    archive also gives one row without a member name; its `content` is NULL if the archive cannot
    be read at all. Stored, deflated and Deflate64 members are read. One archive may hold up to
    2 GB, the most that a binary value takes; `expand_archive_files` has no such limit.
    """
    keys = archives.drop("content")
    packed = archives.select(*keys.columns, "content").mapInArrow(_split, _schema(keys, _PACKED))
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = packed.repartition(n, *keys.columns, "index")
    return spread.mapInArrow(_unpack, _schema(spread.drop("method", "packed"), "content binary"))


class _PlainFile(io.RawIOBase):
    """An Arrow file that fails as a plain file does, which reading a ZIP directory relies on."""

    def __init__(self, file: pa.NativeFile):
        self.file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(len(buffer))
        buffer[:len(data)] = data
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        to = offset + (0, self.file.tell(), self.file.size())[whence]
        if to < 0:
            raise OSError("a place before the start")
        self.file.seek(to)
        return to

    def close(self) -> None:
        self.file.close()
        super().close()


def open_file(path: str) -> BinaryIO:
    """A file of any storage that Arrow knows (local, HDFS, S3, GCS), by the path Spark lists it under."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        storage, name = fs.LocalFileSystem(), "/" + rest.lstrip("/")
    else:
        storage, name = fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))
    return io.BufferedReader(_PlainFile(storage.open_input_file(name)), 1 << 20)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, kinds = [c.split()[0] for c in _PLACES.split(", ")], [*_PACKED_KINDS[:-1], pa.int64(), pa.int64()]
    for batch in batches:
        for at, path in enumerate(batch.column("path").to_pylist()):
            with open_file(path) as stream:
                infos = _directory(stream)
            rows = [(None, -1, 0, 0, zipfile.ZIP_STORED, None if infos is None else 0, 0)]
            rows += [(info.filename, i, info.file_size, info.CRC, info.compress_type,
                      None if info.flag_bits & 1 else info.header_offset, info.compress_size)
                     for i, info in enumerate(infos or []) if not info.is_dir()]
            own = batch.take(pa.array([at] * len(rows)))
            yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                             [*own.schema.names, *names])


def _packed_at(stream: BinaryIO, start: int, size: int) -> bytes | None:
    stream.seek(start)
    header = stream.read(30)
    if len(header) < 30 or not header.startswith(b"PK\x03\x04"):
        return None
    stream.seek(sum(struct.unpack("<HH", header[26:])), io.SEEK_CUR)
    return stream.read(size)


def _read_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened, stream = None, None
    try:
        for batch in batches:
            keys = batch.drop_columns(["method", "start", "packed_bytes"])
            for at, row in enumerate(batch.select(["path", *(c.split()[0] for c in _PLACES.split(", "))]).to_pylist()):
                if row["member"] is None:
                    content = None if row["start"] is None else b""
                elif row["start"] is None:
                    content = None
                elif max(row["n_bytes"], row["packed_bytes"]) > _MAX_VALUE:
                    raise ValueError(f"{row['member']} in {row['path']} is too large for one value: {row['n_bytes']} bytes")
                else:
                    if row["path"] != opened:
                        if stream:
                            stream.close()
                        opened, stream = row["path"], open_file(row["path"])
                    content = unpack(row["method"], _packed_at(stream, row["start"], row["packed_bytes"]),
                                     row["n_bytes"], row["crc"])
                yield keys.slice(at, 1).append_column("content", pa.array([content], pa.binary()))
    finally:
        if stream:
            stream.close()


def list_archives(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """The archive files under a folder: path, modificationTime, length, archive (file name), and the
    values of partition folders such as release_date=2021-05-10. No content is read. Spark doesn't list
    files without a single byte."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).drop("content")
    return files.withColumn("archive", F.substring_index("path", "/", -1))


def expand_archive_files(files: DataFrame) -> DataFrame:
    """files(path, length, ...), as `list_archives` gives them -> the same rows as `expand_archives`, with
    all columns of `files`.

    An archive may have any size, ZIP64 included; one member may hold up to 2 GB, and a larger one stops
    the job with its name. The number of tasks grows with the bytes of all archives, whether they lie in
    many files or in one.
    """
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_BYTES))
    stretch = F.floor(F.coalesce("start", F.lit(0)) / RANGE_BYTES)
    spread = (files.mapInArrow(_places, _schema(files, _PLACES)).repartition(tasks, "path", stretch)
              .sortWithinPartitions("path", "start"))
    return spread.mapInArrow(_read_places, _schema(spread.drop("method", "start", "packed_bytes"), "content binary"))
