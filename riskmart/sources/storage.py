"""List directories and read or write small marker files on any file system configured for Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    """A wrapper for the Hadoop FileSystem API, which PySpark exposes only through its JVM gateway."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._locate(f"{folder}/{pattern}")
        return sorted(
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> str:
        """Write a small file and return its fully qualified URI."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        return fs.makeQualified(hadoop_path).toUri().toString()

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())
