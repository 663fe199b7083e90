"""Read and write small control files on any Hadoop-compatible file system."""

import re
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._drafts: set[str] = set()

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves identically for every reader."""
        return self._files.makeQualified(self._hadoop_path(self.location)).toString()

    def create(self, name: str = ".") -> None:
        """Create the folder, or the named subfolder, if it does not exist."""
        self._files.mkdirs(self._path(name))

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on exit. Do nothing if it already exists."""
        path = self._hadoop_path(self.location)
        if not self._files.exists(path) and self._files.mkdirs(path):
            self._files.deleteOnExit(path)

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists("."):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path("."))
        )

    def matches(self, glob: str) -> list[str]:
        """Return the sorted relative paths that match a glob."""
        pattern = self._hadoop_path(f"{literal_path(self.location)}/{glob}")
        paths = [
            status.getPath().toString()
            for status in self._files.globStatus(pattern) or []
        ]
        return sorted(
            "/".join(path.split("/")[-1 - glob.count("/") :]) for path in paths
        )

    def plain_path(self, name: str) -> str:
        """Return a file's absolute path without the URI scheme and authority."""
        return self._files.makeQualified(self._path(name)).toUri().getPath()

    def modified_at(self, name: str) -> datetime:
        """Return a file's modification time in UTC."""
        millis = self._files.getFileStatus(self._path(name)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def read(self, name: str, max_bytes: int = 2**30) -> bytes:
        """Read up to `max_bytes` from the start of a file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def put_text(self, name: str, text: str) -> None:
        """Write a file atomically, so that readers see either the old or the new content."""
        staging_name = self.draft_name()
        if self._files.getUri().getScheme() == "file":
            # Hadoop does not replace a local file and its checksum atomically.
            staging_path = Path(self.plain_path(staging_name))
            staging_path.parent.mkdir(parents=True, exist_ok=True)
            staging_path.write_text(text, encoding="utf-8")
            staging_path.replace(staging_path.with_name(name))
            return
        stream = self._files.create(self._path(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._path(staging_name), self._path(name), options)

    def draft_name(self) -> str:
        """Generate a unique staging name that Spark's readers ignore."""
        self._drafts.add(name := f"_draft-{uuid.uuid4().hex}")
        return name

    def publish(self, staging_name: str, name: str) -> None:
        """Rename staged output to its final name. Raise `FileExistsError` if that name is taken."""
        if self.exists(name) or not self._files.rename(
            self._path(staging_name), self._path(name)
        ):
            raise FileExistsError(
                f"Another writer has already published {self.location}/{name}"
            )

    def discard(self, staging_name: str) -> None:
        """Delete staged output. Raise `KeyError` unless this instance generated its name."""
        self._drafts.remove(staging_name)
        self._files.delete(self._path(staging_name), True)

    def _path(self, name: str) -> object:
        return self._hadoop_path(f"{self.location}/{name}")
