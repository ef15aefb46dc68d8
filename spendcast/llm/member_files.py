"""Multi-member gzip files that tasks write in a single pass and read by byte range.

I/O uses Arrow's filesystem API, so the files can be stored on a shared mount, HDFS or an object store.
"""

import gzip
import hashlib
import re
import uuid
from typing import Self

from pyarrow import fs
from pyspark.sql import SparkSession

_COMPRESSION_LEVEL = 3


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified, Arrow-compatible URI, so tasks resolve the folder as Spark's own writers do."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )
    return re.sub("^s3a:", "s3:", uri)


class MemberWriter:
    """Writes gzip members to a unique temporary file, which `finish` renames to its content hash.

    A lost executor therefore leaves only a hidden `.open` file, and task retries are idempotent.
    """

    def __init__(self, folder: str, suffix: str):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._files.create_dir(self._folder)
        self._unfinished = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._suffix = suffix
        self._stream = self._files.open_output_stream(
            self._unfinished, compression=None, buffer_size=2**20
        )
        self._digest, self.size = hashlib.sha256(), 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its offset and length."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self) -> str:
        """Close and rename the file, and return its final name."""
        self._stream.close()
        filename = self._digest.hexdigest()[:32] + self._suffix
        self._files.move(self._unfinished, f"{self._folder}/{filename}")
        return filename


class MemberReader:
    """Reads gzip members by byte range from the files in a folder, keeping the most recently used file open."""

    def __init__(self, folder: str):
        self._files, self._folder = fs.FileSystem.from_uri(folder)
        self._name, self._file = None, None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def read(self, filename: str, offset: int, length: int) -> bytes:
        """Read and decompress one member. A corrupt member fails checksum validation."""
        if filename != self._name:
            self._close()
            self._name, self._file = filename, self._files.open_input_file(
                f"{self._folder}/{filename}"
            )
        return gzip.decompress(self._file.read_at(length, offset))

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
