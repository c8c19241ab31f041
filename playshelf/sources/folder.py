"""Small metadata files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory of small, immutable text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read(self, name: str) -> str:
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path_of(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._path_of(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
