"""File utilities that work on any file system supported by Spark."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Writer options for tables that need no _SUCCESS marker. On a local mount, Hadoop would otherwise write a checksum
# file per data file, although Parquet pages have their own, and spawn several processes to set permissions.
NO_SIDECAR_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Folders allocated by this process and not yet removed, keyed by location.
_owned_folders: dict[str, "OwnFolder"] = {}
# Names that Parquet writers use for the nested schema levels between a list and its elements.
_LIST_LEVELS = {"list", "element", "item", "array", "bag", "array_element"}


class Folder:
    """A folder on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_type(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._path_type(self / name)

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the entries matching a glob, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this folder. Never overwrites an existing entry."""
        target = self._path(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(name), target
        ):
            raise FileExistsError(self / new_name)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Never overwrites an existing file."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.tmp")
        final_path = self._path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(self / name)

    def fresh(self, label: str) -> "OwnFolder":
        """Return a new, uniquely named subfolder."""
        return OwnFolder(self, label)


def remove_if_owned(location: str) -> bool:
    """Remove a folder only if this process owns it, and return whether it was removed."""
    if owned_folder := _owned_folders.get(location):
        owned_folder.remove()
    return owned_folder is not None


def read_parquet_columns(spark: SparkSession, file_uri: str) -> set[str]:
    """Read the dotted, lowercase column paths from a Parquet footer, avoiding a Spark job for schema inference."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(file_uri)
    )
    input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    with closing(
        getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(input_file)
    ) as reader:
        columns = reader.getFileMetaData().getSchema().getColumns().toString().lower()
    column_paths = (match.split(", ") for match in re.findall(r"\[([^][]+)\]", columns))
    return {
        ".".join(level for level in levels if level not in _LIST_LEVELS)
        for levels in column_paths
    }


class OwnFolder:
    """A randomly named folder owned by this process. Only owned folders may be removed."""

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.location = parent / self.name
        self._system, self._path = parent._system, parent._path(self.name)
        _owned_folders[self.location] = self

    def remove(self) -> None:
        self._system.delete(self._path, True)
        _owned_folders.pop(self.location, None)

    def remove_at_exit(self) -> None:
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
