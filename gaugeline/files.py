"""Helpers for small sidecar files, on any Hadoop-compatible file system that Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FolderStorage:
    """File operations on paths relative to a root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._jvm = spark._jvm
        self._root = self._java("org.apache.hadoop.fs.Path")(folder)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def url(self) -> str:
        """The folder's fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._root).toString()

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        paths = self._listing(self._system.listStatus(self._path(subfolder)))
        return sorted(path.rpartition("/")[2] for path in paths)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, which may span subfolders."""
        statuses = self._system.globStatus(self._path(pattern))
        depth = pattern.count("/") + 1
        paths = self._listing(statuses) if statuses else []
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def exists(self, name: str) -> bool:
        """Check whether a file or folder with this name exists."""
        return self._system.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        """Check whether the name refers to a file rather than a folder."""
        return self._system.isFile(self._path(name))

    def read_text(self, name: str) -> str:
        """Read an entire file as UTF-8 text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(dst) or not self._system.rename(
            self._path(src), self._path(dst)
        ):
            raise OSError(f"Could not rename {src} to {dst} in {self.folder}")

    def _listing(self, statuses) -> list[str]:
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as a single "{a,b}" string to avoid three JVM calls per path.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return [path for path in listing[1:-1].split(",") if path]

    def _path(self, name: str):
        return self._java("org.apache.hadoop.fs.Path")(self._root, name)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


class TempFolder(FolderStorage):
    """A temporary folder that must not already exist. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        if self.exists("."):
            raise FileExistsError(folder)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._root)
