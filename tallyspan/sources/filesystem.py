"""File utilities built on the Hadoop FileSystem API, for any path that Spark can resolve."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that ingests every new file regardless of age.

    By default, Spark skips files more than a week older than the newest file.
    """
    return spark.readStream.option("maxFileAge", "36500d")


class SharedPath:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def remove_folder(self) -> None:
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether this file's content starts with ``prefix``, decompressing it if needed."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._files.getConf()).getCodec(self._path)
        stream = self._files.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically by renaming a temporary file. The destination must not already exist."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: SharedPath) -> None:
        """Move this file to ``target``, which must not already exist."""
        if self._files.exists(target._path) or not self._files.rename(
            self._path, target._path
        ):
            raise FileExistsError(f"cannot move {self} to {target}")
