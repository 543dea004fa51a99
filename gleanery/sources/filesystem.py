"""Read and write small control files on any file system Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from gleanery.errors import GleaneryError


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a folder ``uri``. Python tasks cannot use the Hadoop file system."""
    scheme, _, location = uri.partition(":")
    file_system, path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe=':/@')}"
    )
    return file_system, path.rstrip("/")


class Folder:
    """A folder at any Hadoop-compatible URI, created when its first file is written."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(uri)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def _child(self, name: str):
        return self._to_path(self._path, name)

    def require_unused(self) -> None:
        """Raise if the folder exists and is not empty, so that a job can fail fast."""
        if (
            self._files.exists(self._path)
            and self._files.listStatusIterator(self._path).hasNext()
        ):
            raise GleaneryError(f"{self.uri} is in use already; give a new folder.")

    def has(self, name: str) -> bool:
        """Return whether the named file exists."""
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def subfolder_sizes(self) -> dict[str, int]:
        """Return the :meth:`size` of each immediate subfolder, keyed by URI."""
        paths = (
            status.getPath()
            for status in self._files.listStatus(self._path)
            if status.isDirectory()
        )
        return {
            path.toString(): self._files.getContentSummary(path).getLength()
            for path in paths
        }

    def modified_times(self) -> dict[str, float]:
        """Return each file's modification time in seconds, according to the file system's clock."""
        statuses = self._files.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read(self, name: str) -> str:
        """Read the named file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write text to the named file."""
        stream = self._files.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_name = f"draft-{uuid.uuid4().hex}"
        self.write(temp_name, text)
        if not self.has(name) and self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            return True
        self._files.delete(self._child(temp_name), False)
        return False

    @contextmanager
    def marker(self) -> Iterator[str]:
        """Create an empty marker file, yield its unique name and delete it on exit."""
        name = uuid.uuid4().hex
        self.write(name, "")
        try:
            yield name
        finally:
            self._files.delete(self._child(name), False)
