"""Small-file I/O through the Hadoop file system that Spark uses for a path."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def stems(self, suffix: str) -> list[str]:
        """List the entry names that end in `suffix`, with it removed; empty if this directory does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = [entry.getPath().getName() for entry in entries]
        return sorted(
            name.removesuffix(suffix) for name in names if name.endswith(suffix)
        )

    def files(self) -> list[tuple[str, int]]:
        """List the name and modification time (ms) of each file in this directory, except those hidden from Spark."""
        entries = (
            entry for entry in self._files.listStatus(self._path) if entry.isFile()
        )
        files = (
            (entry.getPath().getName(), entry.getModificationTime())
            for entry in entries
        )
        return [
            (name, mtime) for name, mtime in files if not name.startswith(("_", "."))
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create the file atomically; raise `FileExistsError` if it already exists."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}.draft")
        with closing(self._files.create(temp_path._path, False)) as stream:
            stream.write(bytearray(text.encode()))
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename without overwriting; raise `FileExistsError` if the target already exists."""
        if not target.exists() and self._files.rename(self._path, target._path):
            return
        raise (
            FileExistsError(str(target))
            if target.exists()
            else OSError(f"cannot move {self} to {target}")
        )

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
