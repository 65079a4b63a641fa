"""Versioned Parquet tables with atomic overwrites and upserts.

Plain Parquet cannot be updated in place, and overwriting a folder destroys the table if the job then fails.
Each write therefore goes to a new version folder and becomes visible once its commit marker exists. A job may read a
table while writing the next version. Each table supports one writer at a time, and this module never deletes data.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.types import StructType

from billfold.functions.variants import quoted
from billfold.operators.groups import last_per_key
from billfold.sources.storage import Location, escape_glob

_VERSION_MARKER_FILE = "_version.json"


class VersionFolders:
    """Manages a table's version folders and their commit metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._newest: int | None = None

    def next_name(self) -> str:
        """Return the next version folder name. Data written there is invisible to readers until committed."""
        return _format_version(self._newest_number() + 1)

    def write(self, df: DataFrame) -> str:
        """Write a DataFrame to a new version folder and return the folder name."""
        version = self.next_name()
        df.write.parquet(self.path(version))
        return version

    def commit(self, version: str, metadata: dict[str, Any]) -> None:
        """Commit a version by writing the table metadata to its marker file."""
        Location(
            self.spark, f"{self.path(version)}/{_VERSION_MARKER_FILE}"
        ).create_json(metadata)

    def description(self) -> dict[str, Any]:
        """Return the metadata of the latest commit, or an empty dict if there is none."""
        versions = map(_format_version, range(self._newest_number(), 0, -1))
        markers = (
            Location(self.spark, f"{self.path(version)}/{_VERSION_MARKER_FILE}")
            for version in versions
        )
        return next((marker.read_json() for marker in markers if marker.exists()), {})

    def read(self, schema: dict[str, Any], *names: str) -> DataFrame:
        """Read the named folders using a schema in Spark's JSON format."""
        paths = [escape_glob(self.path(name)) for name in names]
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def names(self) -> list[str]:
        """Return all version folder names, committed or not, oldest first."""
        return sorted(
            name
            for name in Location(self.spark, self.folder).children()
            if name.isdigit()
        )

    def path(self, name: str) -> str:
        """Return the full path of the named folder."""
        return f"{self.folder}/{name}"

    def _newest_number(self) -> int:
        """Return the highest version number. Lists the folder only once, then probes for subsequent versions."""
        if self._newest is None:
            self._newest = max(map(int, self.names()), default=0)
        while Location(
            self.spark, self.path(_format_version(self._newest + 1))
        ).exists():
            self._newest += 1
        return self._newest


class VersionedTable:
    """A merge-on-read table of a base snapshot plus upsert deltas, resolved to the latest row per key.

    An upsert writes only the given rows. The table is compacted after ``compact_after`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        compact_after: int = 30,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.compact_after = compact_after
        self._folders = VersionFolders(spark, folder)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._folders.description())

    def note(self) -> Any:
        """Return the custom JSON metadata saved with the latest commit, if any."""
        return self._folders.description().get("note")

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        metadata = self._folders.description()
        if not metadata:
            raise FileNotFoundError(f"no table has been written at {self.folder}")
        return self._newest_rows(metadata["schema"], metadata["parts"])

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``batch_df``."""
        return self.read().join(
            batch_df.select(self.keys).distinct(), self.keys, "left_semi"
        )

    def replace(self, df: DataFrame, note: Any = None) -> Self:
        """Overwrite the table with ``df``."""
        self._add_part(df, [], note)
        return self

    def upsert(self, df: DataFrame, note: Any = None) -> Self:
        """Insert rows, replacing existing rows that have the same keys. Keys must be unique and non-null."""
        if not self.keys:
            raise ValueError("a table needs keys to be upserted")
        existing_parts = self._folders.description().get("parts", [])
        self._add_part(df, existing_parts, note)
        if len(existing_parts) >= self.compact_after:
            self.replace(self.read(), note)
        return self

    def obsolete_folders(self) -> list[str]:
        """Return superseded version folders, which a retention job may delete once their readers have finished."""
        active_parts = self._folders.description().get("parts", [])
        older_versions = (
            version
            for version in self._folders.names()
            if version < max(active_parts, default="")
        )
        return [
            self._folders.path(version)
            for version in older_versions
            if version not in active_parts
        ]

    def _add_part(self, df: DataFrame, existing_parts: list[str], note: Any) -> None:
        part = self._folders.write(df)
        self._folders.commit(
            part,
            {
                "schema": df.schema.jsonValue(),
                "parts": [*existing_parts, part],
                "note": note,
            },
        )

    def _newest_rows(self, schema: dict[str, Any], parts: Sequence[str]) -> DataFrame:
        base_df, *deltas = [self._folders.read(schema, part) for part in parts]
        if not deltas:
            return base_df
        updates_df = deltas[0]
        if len(deltas) > 1:
            indexed = [
                df.withColumn("_part", lit(index)) for index, df in enumerate(deltas)
            ]
            updates_df = last_per_key(
                reduce(DataFrame.unionByName, indexed), self.keys, ["_part"]
            ).drop("_part")
        unchanged_df = base_df.join(
            updates_df.select(self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(updates_df).select(
            *map(quoted, base_df.columns)
        )


class TableSet:
    """A group of tables overwritten in one atomic commit, so output from different runs is never mixed.

    The tables are stored as sibling Parquet folders named ``table=<name>``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folders = VersionFolders(spark, folder)

    def replace(self, **tables: DataFrame) -> Self:
        """Write each DataFrame to the table named by its keyword and commit them together."""
        version = self._folders.next_name()
        for table, df in tables.items():
            df.write.parquet(self._folders.path(f"{version}/table={table}"))
        return self._commit(version, {table: df.schema for table, df in tables.items()})

    def triage(self, df: DataFrame, accept: Column) -> Self:
        """Write rows that satisfy ``accept`` to ``accepted`` and all others to ``quarantine``, in a single pass."""
        version = self._folders.next_name()
        routed_df = df.withColumn(
            "table", when(accept, "accepted").otherwise("quarantine")
        )
        routed_df.write.parquet(self._folders.path(version), partitionBy="table")
        return self._commit(version, {"accepted": df.schema, "quarantine": df.schema})

    def read(self, table: str) -> DataFrame:
        """Read one table from the latest commit."""
        metadata = self._folders.description()
        if table not in metadata.get("schemas", {}):
            raise FileNotFoundError(
                f"no table {table} has been written at {self._folders.folder}"
            )
        return self._folders.read(
            metadata["schemas"][table], f"{metadata['version']}/table={table}"
        )

    def _commit(self, version: str, schemas: dict[str, StructType]) -> Self:
        for table in schemas:
            Location(
                self._folders.spark, self._folders.path(f"{version}/table={table}")
            ).create_folder()
        json_schemas = {table: schema.jsonValue() for table, schema in schemas.items()}
        self._folders.commit(version, {"version": version, "schemas": json_schemas})
        return self


def _format_version(number: int) -> str:
    return f"{number:010d}"
