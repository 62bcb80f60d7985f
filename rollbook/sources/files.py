"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's file system, such as ``hdfs://...`` or a mounted folder."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically. An existing file is never overwritten."""
        temp_file = SharedPath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "SharedPath") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")


class TemporaryFolder(SharedPath):
    """A randomly named folder. Only the current run writes to it, so it is safe to delete."""

    def __init__(self, parent: SharedPath) -> None:
        super().__init__(parent._spark, f"{parent}/rollbook-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._path)
