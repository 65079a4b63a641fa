"""Session catalog entries for external tables and views. Dropping an entry never deletes the data files."""

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from billfold.functions.variants import quoted
from billfold.session import new_work_folder, get_state_partition_count
from billfold.sources.storage import Location

_OUTPUT_PROPERTY = "billfold.output"


class CatalogName:
    """A catalog entry for the table in a folder. Only tables in the same output folder may replace it."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.identifier = ".".join(map(quoted, name.split(".")))
        self._folder = Location(spark, folder).qualified()
        self._output = short_hash(self._folder.rpartition("/")[0])

    def define_table(self, schema: StructType, properties: Mapping[str, str]) -> None:
        """Register the Parquet files in the folder as an external table."""
        self._drop_unless(None)
        self.spark.catalog.createTable(self.identifier, self._folder, "parquet", schema)
        for key, value in {_OUTPUT_PROPERTY: self._output, **properties}.items():
            self.spark.sql(
                f"ALTER TABLE {self.identifier} SET TBLPROPERTIES (? = ?)", [key, value]
            )

    def define_view(self, query: str) -> None:
        """Register a SQL query over the folder as a view. An existing view is replaced without dropping it first."""
        self._drop_unless("VIEW")
        properties_clause = f"TBLPROPERTIES ('{_OUTPUT_PROPERTY}' = '{self._output}')"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier} {properties_clause} AS {query}"
        )

    def _drop_unless(self, type_to_keep: str | None) -> None:
        if not self.spark.catalog.tableExists(self.identifier):
            return
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        )
        if properties.get(_OUTPUT_PROPERTY) != self._output:
            raise ValueError(f"the name {self.identifier} belongs to another table")
        object_type = (
            "VIEW"
            if self.spark.catalog.getTable(self.identifier).tableType == "VIEW"
            else "TABLE"
        )
        if object_type != type_to_keep:
            self.spark.sql(f"DROP {object_type} {self.identifier}")


def short_hash(text: str) -> str:
    """Return a truncated SHA-256 hex digest of a string, such as a path, for use in identifiers."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` in the shared folder, bucketed and sorted so micro-batch joins need not shuffle or sort it."""
    spark = df.sparkSession
    table_name = f"billfold_buckets_{uuid.uuid4().hex}"
    num_buckets = get_state_partition_count(spark)
    folder = new_work_folder(spark, "buckets")
    df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(
        key
    ).saveAsTable(table_name, path=folder)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
