"""File system operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the folder's children, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        # Fetch the listing from the JVM as a single string, since one Py4J call per child would take seconds.
        listing = self._jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString(
            "\0"
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def has(self, name: str) -> bool:
        """Return whether the folder has a child with this name."""
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self, name: str) -> int:
        """Return a child's modification time in epoch seconds."""
        return (
            self._files.getFileStatus(self._child(name)).getModificationTime() // 1000
        )

    def touch(self, name: str) -> None:
        """Create an empty file in the folder, failing if it exists."""
        self._files.create(self._child(name), False).close()

    def adopt(
        self, source: "OwnFolder", name: str, new_name: str, mtime_seconds: int
    ) -> None:
        """Set a file's modification time and atomically move it here from a folder on the same file system."""
        self._files.mkdirs(self._path)
        self._files.setTimes(source._child(name), 1000 * mtime_seconds, -1)
        if not self._files.rename(source._child(name), self._child(new_name)):
            raise OSError(
                f"could not move {source.location}/{name} to {self.location}/{new_name}"
            )

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class OwnFolder(Folder):
    """A new folder created and owned by this object. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self._files.exists(self._path):
            raise FileExistsError(
                f"{location} exists already; is another job writing there?"
            )
        self._files.mkdirs(self._path)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


class ScratchFolder(OwnFolder):
    """A uniquely named temporary folder that is deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/holdfast-{uuid.uuid4().hex}")
        self._files.deleteOnExit(self._path)
