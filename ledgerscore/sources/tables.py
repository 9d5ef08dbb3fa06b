"""Versioned output tables with atomic commits, so an interrupted job never exposes partial results.

Each write goes to a new folder of plain Parquet or CSV files and becomes visible only once a manifest,
`_versions/<number>.json`, references it. Data is never overwritten or deleted: readers of older
versions are unaffected, and a rerun uses the version numbers to detect completed writes.
Each table supports one writer at a time.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from ledgerscore.functions.columns import quoted
from ledgerscore.operators.latest import get_latest_per_key
from ledgerscore.sources.filesystem import Location
from ledgerscore.sources.scratch import new_scratch_path

# Number of incremental write folders that are compacted into one.
FOLDERS_PER_MERGE = 16

# Compaction rewrites the base snapshot once the upsert deltas reach this fraction of its size.
REWRITE_SHARE = 0.25

_log = logging.getLogger(__name__)

_WRITE_FOLDER = re.compile(r"write=(?P<number>\d+)-\w+")

_FORMAT_OPTIONS = {
    "parquet": {},
    # Standard CSV quoting that preserves values exactly, including leading and trailing whitespace.
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


@dataclass(frozen=True)
class Version:
    """The manifest of a table version: its data folders, oldest first, and the metadata to read them.

    In a table with `keys`, the first folder is the base snapshot and the rest are upsert deltas.
    """

    folders: list[str]
    file_format: str
    partitioned: bool
    keys: list[str]
    schema: dict
    owner: str | None


class Table:
    """A versioned table that supports full overwrites and appends. Versions are numbered from 0."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self._root = Location(spark, self.path)
        self._partition_by = list(partition_by)
        self._format = file_format
        self._keys: list[str] = []
        self._owner: str | None = None

    def claim(self, owner: str | None) -> None:
        """Set the owner for subsequent writes (`None` for a batch job). Other owners' writes are rejected."""
        self._owner = owner
        self._require_ownership()

    def has_version(self, number: int) -> bool:
        """Return whether the given version has been committed."""
        return self._version_file(number).exists()

    def next_number(self) -> int:
        """Return the next version number, using binary search to avoid a directory listing."""
        upper_bound = 0
        while self.has_version(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, key=lambda number: not self.has_version(number)
        )

    def version(self, number: int | None = None) -> Version:
        """Load the manifest of the given version, defaulting to the current one."""
        manifest_file = self._version_file(
            self.next_number() - 1 if number is None else number
        )
        if not manifest_file.exists():
            raise FileNotFoundError(f"no such version of the table at {self.path}")
        return Version(**json.loads(manifest_file.read_text()))

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        return self._rows(self.version(number))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored data."""
        return self._rows(self._commit([self._write(rows)], rows.schema))

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, using tiered compaction to keep the folder count low."""
        folders = [*self._current_folders(), self._write(rows)]
        write_count = self.next_number() + 1
        while write_count % FOLDERS_PER_MERGE == 0:
            recent_df = self._rows(
                self._version_of(folders[-FOLDERS_PER_MERGE:], rows.schema)
            )
            folders[-FOLDERS_PER_MERGE:] = [
                self._write(recent_df.hint("rebalance", *self._partition_by))
            ]
            write_count //= FOLDERS_PER_MERGE
        self._commit(folders, rows.schema)

    def current_paths(self) -> list[str]:
        """Return the current version's folder paths, for use by external readers."""
        return self._paths(self._current_folders())

    def announce(self) -> None:
        """Write the current version's file URIs, in order, to `LATEST`, a text file with a stable path."""
        lines = []
        for folder in (self._root / name for name in self._current_folders()):
            uri = folder.uri()
            lines += [
                f"{uri}/{name}\n"
                for name in sorted(folder.names())
                if name.startswith("part-")
            ]
        (self._root / "LATEST").replace_text("".join(lines))

    def announced_paths(self) -> list[str]:
        """Return the file paths listed in `LATEST`."""
        return (self._root / "LATEST").require().read_text().splitlines()

    def read_announced(self) -> DataFrame:
        """Read the files listed in `LATEST`."""
        return self._reader(self.version()).load(self.announced_paths())

    def expired_paths(self, keep_versions: int = 3) -> list[str]:
        """Return the folders unreferenced by the last `keep_versions` versions, including orphaned writes.

        The storage owner can safely delete them once the last job on the table has succeeded.
        """
        next_version = self.next_number()
        retained_versions = range(max(next_version - keep_versions, 0), next_version)
        referenced = {
            folder.split("/")[0]
            for number in retained_versions
            for folder in self.version(number).folders
        }
        folder_matches = filter(None, map(_WRITE_FOLDER.fullmatch, self._root.names()))
        candidates = {
            match.group()
            for match in folder_matches
            if int(match["number"]) < next_version
        }
        return self._paths(sorted(candidates - referenced))

    def _require_ownership(self) -> None:
        if self.has_version(0) and self.version(0).owner != self._owner:
            raise ValueError(
                f"the table at {self.path} belongs to another job or checkpoint"
            )

    def _version_file(self, number: int) -> Location:
        return self._root / f"_versions/{number}.json"

    def _current_folders(self) -> list[str]:
        return self.version().folders if self.has_version(0) else []

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/{folder}" for folder in folders]

    def _write(self, rows: DataFrame, partitioned: bool = True) -> str:
        self._require_ownership()
        folder = f"write={self.next_number()}-{uuid.uuid4().hex[:12]}"
        writer = rows.write.format(self._format).options(
            **_FORMAT_OPTIONS[self._format]
        )
        writer.partitionBy(self._partition_by if partitioned else []).save(
            f"{self.path}/{folder}"
        )
        return folder

    def _version_of(self, folders: list[str], schema: StructType) -> Version:
        partitioned = bool(self._partition_by)
        return Version(
            folders,
            self._format,
            partitioned,
            self._keys,
            schema.jsonValue(),
            self._owner,
        )

    def _commit(self, folders: list[str], schema: StructType) -> Version:
        number = self.next_number()
        version = self._version_of(folders, schema)
        self._version_file(number).create_text(json.dumps(asdict(version)))
        _log.info("published version %d of %s", number, self.path)
        return version

    def _reader(self, version: Version) -> DataFrameReader:
        reader = self.spark.read.format(version.file_format).schema(
            StructType.fromJson(version.schema)
        )
        return reader.options(**_FORMAT_OPTIONS[version.file_format])

    def _rows(self, version: Version) -> DataFrame:
        reader = self._reader(version)
        if version.partitioned:
            reader = reader.option("basePath", self.path)
        paths = self._paths(version.folders)
        columns = list(map(quoted, StructType.fromJson(version.schema).names))
        if not version.keys or len(paths) == 1:
            return reader.load(paths).select(*columns)
        changes_df = self._last_changes(version)
        unchanged_df = reader.parquet(paths[0]).join(
            changes_df, version.keys, "left_anti"
        )
        return unchanged_df.select(*columns).union(
            changes_df.filter("_present").select(*columns)
        )

    def _last_changes(self, version: Version) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add("_present", "boolean")
            .add("_version", "integer")
        )
        changes_df = self.spark.read.schema(schema).parquet(
            *self._paths(version.folders[1:])
        )
        return get_latest_per_key(
            changes_df, version.keys, struct("_version", "_present")
        )


class PartitionedTable(Table):
    """A table that supports partition overwrites. Partition values must not need escaping in paths."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path, [partition_column])
        self._column = partition_column

    def partitions(self) -> dict[str, str]:
        """Map each stored partition value to its folder."""
        return {folder.rsplit("=", 1)[1]: folder for folder in self._current_folders()}

    def replace_partitions(
        self, rows: DataFrame, partition_values: Sequence[str]
    ) -> None:
        """Replace the given partitions with `rows`, leaving all others unchanged."""
        write_folder = self._write(rows)
        new_partitions = {
            value: f"{write_folder}/{self._column}={value}"
            for value in partition_values
        }
        folders = (self.partitions() | new_partitions).values()
        self._commit(
            [folder for folder in folders if (self._root / folder).exists()],
            rows.schema,
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Base snapshots can be partitioned by a subset of the keys to enable partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self._keys = list(keys)

    def replace(self, rows: DataFrame) -> DataFrame:
        return super().replace(self._gathered(rows))

    def newest_rows(self, number: int) -> DataFrame:
        """Read a version's last folder, which contains at least the rows that version wrote."""
        version = self.version(number)
        if len(version.folders) == 1:
            return self._rows(version)
        return self.spark.read.parquet(*self._paths(version.folders[-1:])).filter(
            "_present"
        )

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> None:
        """Delete the keys in `remove`, then insert or update `rows`. Keys must not be null."""
        if not self.has_version(0):
            self.replace(rows)
            return
        changes_df = rows.withColumn("_present", lit(True))
        if remove is not None:
            tombstones_df = remove.select(*self._keys, lit(False).alias("_present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        delta_folder = self._write(
            changes_df.withColumn("_version", lit(self.next_number())),
            partitioned=False,
        )
        self._commit(
            self._merged([*self._current_folders(), delta_folder], rows.schema),
            rows.schema,
        )

    def _merged(self, folders: list[str], schema: StructType) -> list[str]:
        base_folder, *delta_folders = folders
        if len(delta_folders) < FOLDERS_PER_MERGE:
            return folders
        version = self._version_of(folders, schema)
        base_size, *delta_sizes = ((self._root / folder).size() for folder in folders)
        if sum(delta_sizes) < REWRITE_SHARE * base_size:
            return [
                base_folder,
                self._write(self._last_changes(version), partitioned=False),
            ]
        return [self._write(self._gathered(self._rows(version)))]

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return (
            rows.hint("rebalance", *self._partition_by) if self._partition_by else rows
        )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch path."""
    return str(output_dir) if output_dir else new_scratch_path(spark)


def publish(rows: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Replace the named table in the output folder with `rows` and return the stored data."""
    return Table(rows.sparkSession, f"{folder}/{table_name}").replace(rows)
