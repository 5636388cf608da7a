"""File utilities built on the same Hadoop FileSystem API that Spark uses for I/O."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def numbered_children(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of children named `<prefix><number>`, in ascending order."""
        if not self.exists():
            return []
        # Fetch one `{path,path}` string: a Py4J call per path would take seconds for thousands.
        apache = self._spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(
            map(int, re.findall(rf"/{re.escape(prefix)}(-?[0-9]+)[,}}]", listing))
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path (with scheme and authority), valid on every machine."""
        return self._system.makeQualified(self._path).toString()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )
        temp_file.write_text(text)
        temp_file.rename(self._path.toString())

    def rename(self, path: str) -> None:
        """Move to `path`, which must not already exist."""
        target = Location(self._spark, path)
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.qualified()} to {path}")


class OwnedFolder(Location):
    """A uniquely named directory created by this run. A run may only delete directories it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
