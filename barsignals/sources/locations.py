"""Small-file operations on any file system available to the session: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location outside Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def listing(self) -> set[tuple[str, int, int]]:
        """Recursively list the files at this path or glob as (path, size in bytes, modification time) tuples."""
        files = set()
        pending = list(self._files.globStatus(self._path) or [])
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending.extend(self._files.listStatus(status.getPath()))
            else:
                files.add(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
        return files

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        """Read a small UTF-8 file, decompressing it if its extension (e.g. `.gz`) matches a codec."""
        codec_factory = (
            self.spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
                self._files.getConf()
            )
        )
        stream = self._files.open(self._path)
        try:
            if codec := codec_factory.getCodec(self._path):
                stream = codec.createInputStream(stream)
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file in this directory. An existing file is never overwritten."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if target.exists() or not self._files.rename(temp_file._path, target._path):
            raise FileExistsError(target.path)
