"""A versioned set of Parquet tables with atomic commits.

Each build writes its tables to a new folder and then commits a numbered JSON manifest that lists them::

    <location>/<prefix><layer>/build-<id>/<prefix><table>/part-....parquet
    <location>/<prefix><layer>/commits/0000000007.json

The highest commit number is the current build. Readers therefore see all tables of a build or none of them,
an interrupted job changes nothing, and a job can read the same table that it replaces. Nothing
is overwritten in place. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.files import Folder, OwnFolder
from tillhouse.scratch import scratch_location

# A journal is an auxiliary table that logs the merges applied to a table. It is excluded from the
# build's table listing and is dropped when its table is overwritten.
JOURNAL_DIR = ".journal"


def validate_prefix(prefix: str) -> None:
    """Check that a table prefix is empty or a simple identifier, since it is used in paths and SQL."""
    if not re.fullmatch(r"([A-Za-z][A-Za-z0-9_]*)?", prefix):
        raise ValueError(
            f"A prefix is a letter followed by letters, digits or underscores, not {prefix!r}."
        )


def file_in_layer(uri: str) -> str:
    """Return a data file's path relative to its layer: ``<build>/<table>/<file>``."""
    return "/".join(uri.split("/")[-3:])


class Build(Mapping[str, DataFrame]):
    """A snapshot of a layer's tables, keyed by name, with the commit metadata in ``notes``."""

    def __init__(self, layer: "Layer", number: int, tables: dict, notes: dict):
        self.layer = layer
        self.number = number
        self.notes = notes
        self._tables = tables

    def __iter__(self) -> Iterator[str]:
        return (name for name in sorted(self._tables) if not name.endswith(JOURNAL_DIR))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(f"{self.layer.folder.location} holds no table {name}")
        return self.read(name, self._tables[name]["paths"])

    @property
    def mark(self) -> list:
        """Unique identifier of this build: the first build in its lineage, and its own commit number."""
        return [self.notes.get("origin"), self.number]

    def paths(self, name: str) -> list[str]:
        """Return a table's relative paths, oldest first: one folder, or several folders and files after updates."""
        return list(self._tables[name]["paths"]) if name in self else []

    def locations(self, name: str) -> list[str]:
        return [self.layer.folder / path for path in self.paths(name)]

    def files(self, name: str, paths: Iterable[str] | None = None) -> list[str]:
        """List a table's data files relative to the layer, optionally limited to ``paths``."""
        df = self[name] if paths is None else self.read(name, paths)
        return sorted(map(file_in_layer, df.inputFiles()))

    def read(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Read the given paths of a table using its stored schema."""
        reader = self.layer.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        )
        return reader.parquet(*(self.layer.folder / path for path in paths))

    def folders(self) -> set[str]:
        """Return the names of the build folders referenced by this build's tables."""
        return {
            path.split("/")[0]
            for table in self._tables.values()
            for path in table["paths"]
        }


class Draft(Build):
    """An uncommitted draft build, visible only to the job that is writing it."""

    def __init__(self, layer: "Layer", number: int, tables: dict, notes: dict):
        super().__init__(layer, number, tables, notes)
        self.folder = layer.folder.fresh("build")
        self.notes.setdefault("origin", self.folder.name)

    def write(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back. ``options`` are passed to the Parquet writer."""
        self._tables.pop(name + JOURNAL_DIR, None)
        return self.revise(name, [], rows, **options)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table, creating it if needed, and return the full table."""
        return self.revise(name, self.paths(name), rows)

    def revise(
        self, name: str, retained_paths: Iterable[str], rows: DataFrame, **options
    ) -> DataFrame:
        """Replace a table's contents with ``retained_paths`` plus ``rows``, and return the full table."""
        path = f"{self.folder.name}/{self.layer.prefix}{name}"
        rows.write.options(**options).parquet(self.layer.folder / path)
        self._tables[name] = {
            "paths": [*retained_paths, path],
            "schema": rows.schema.jsonValue(),
        }
        return self[name]

    def _commit(self) -> None:
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        self.layer.folder.add_text(_commit_path(self.number), manifest)


def _commit_path(number: int) -> str:
    return f"commits/{number:010d}.json"


class Layer:
    """The stored tables of one warehouse layer, such as ``raw``, ``staging`` or ``star``.

    Layers with different names or prefixes can share a location. If ``location`` is None, the layer is
    kept in scratch storage until the application exits, which is useful for dry runs.
    """

    def __init__(
        self, spark: SparkSession, location: str | None, name: str, prefix: str = ""
    ):
        validate_prefix(prefix)
        self.spark = spark
        self.name = name
        self.prefix = prefix
        location = scratch_location(spark, name) if location is None else location
        self.folder = Folder(spark, Folder(spark, location) / f"{prefix}{name}")
        self._own_folders: list[OwnFolder] = []
        self._last_seen = 0

    def current(self) -> Build:
        """Return the latest committed build, or an empty build if there are no commits."""
        # List the commits once, then only probe for later numbers, since a stream can add many commits.
        number = self._last_seen or int(
            (self.folder.last_name("commits/*.json") or "0").removesuffix(".json")
        )
        if not number:
            return Build(self, 0, {}, {})
        while self.folder.exists(_commit_path(number + 1)):
            number += 1
        self._last_seen = number
        manifest = json.loads(self.folder.read_text(_commit_path(number)))
        return Build(self, number, manifest["tables"], manifest["notes"])

    def rebuild(self) -> AbstractContextManager[Draft]:
        """Open a draft build that replaces all tables when its ``with`` block exits successfully."""
        return self._drafting(Draft(self, self.current().number + 1, {}, {}))

    def amend(self) -> AbstractContextManager[Draft]:
        """Like :meth:`rebuild`, but tables that the draft does not write are carried over unchanged."""
        current = self.current()
        return self._drafting(
            Draft(self, current.number + 1, current._tables, current.notes)
        )

    @contextmanager
    def _drafting(self, draft: Draft) -> Iterator[Draft]:
        # Clean up before a build rather than after it, so readers of the previous build have time to finish.
        self.sweep()
        try:
            yield draft
        except BaseException:
            draft.folder.remove()
            raise
        self._own_folders.append(draft.folder)
        draft._commit()

    def sweep(self) -> None:
        """Delete build folders written by this instance that the current build no longer references."""
        if self._own_folders:
            referenced_folders = self.current().folders()
            for folder in [
                folder
                for folder in self._own_folders
                if folder.name not in referenced_folders
            ]:
                folder.remove()
                self._own_folders.remove(folder)

    def superseded(self) -> list[str]:
        """List folders that the current build does not reference. They can be deleted while no job is writing."""
        referenced_folders = self.current().folders()
        return [
            self.folder / name
            for name in self.folder.names("build-*")
            if name not in referenced_folders
        ]
