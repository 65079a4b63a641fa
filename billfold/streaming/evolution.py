"""Schema inference and evolution for streamed replies. The schema widens as new fields and types appear."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from billfold.functions.variants import quoted
from billfold.operators.inference import infer_field_types
from billfold.operators.replies import RESULT_COLUMN, with_result
from billfold.operators.schemas import JsonSchema
from billfold.session import cut_lineage, overridden
from billfold.sources.names import CatalogName, short_hash
from billfold.sources.storage import Location, escape_glob
from billfold.sources.versioned import VersionFolders
from billfold.streaming.sinks import for_each_batch

# JSON keys and paths appear in the generated SQL as quoted identifiers, where ``${...}`` must not be substituted.
_NO_SUBSTITUTION_SETTINGS = {"spark.sql.variable.substitute": "false"}


class EvolvingTable:
    """An append-only table of each reply's ``keep`` columns, plus a typed column per top-level key of its result.

    Each batch is cast to the merged schema of all replies so far, which is saved in the same commit as its rows.
    Batches that share a schema form a generation. Earlier generations are not rewritten when the schema
    changes; they are widened on read. List the paths of objects with dynamic keys in ``maps`` to store them as
    string maps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keep: Sequence[str],
        maps: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.keep = list(keep)
        self.maps = list(maps)
        self._folders = VersionFolders(spark, folder)

    def append(
        self, replies: DataFrame, every: str | None = None, feed: str = "replies"
    ) -> StreamingQuery:
        """Append a stream of replies exactly once. Multiple feeds may run one at a time, each with its checkpoint."""
        checkpoint = f"{self.folder}/_checkpoint/{feed}"
        return for_each_batch(
            replies,
            lambda df, batch_id: self.add(df, {feed: batch_id}),
            checkpoint,
            every,
            "append",
        )

    def add(
        self, replies: DataFrame, progress: Mapping[str, int] | None = None
    ) -> None:
        """Widen the schema to fit a batch of replies and append them. Unusable replies get null fields.

        ``progress`` maps a feed to its micro-batch ID, so a batch replayed after a restart is not written twice.
        """
        # Evaluate even a replayed micro-batch, because that is what commits the state of upstream operators.
        replies = cut_lineage(
            with_result(replies).select(*self.keep, "info", RESULT_COLUMN)
        )
        metadata = self._saved()
        if not progress or not progress.items() <= metadata["progress"].items():
            known_types = self.schema().field_types(replies.sparkSession)
            schema = JsonSchema.of(
                infer_field_types(replies, known_types, self.maps), self.keep
            )
            metadata["progress"].update(progress or {})
            self._store(schema.apply(replies, col(RESULT_COLUMN)), schema, metadata)
        self._update_views()

    def schema(self) -> JsonSchema:
        """Return the latest committed schema, which is compatible with every stored row."""
        generations = self._saved()["generations"]
        return JsonSchema(generations[-1]["types"] if generations else {}, self.keep)

    def read(self) -> DataFrame:
        """Read all rows with the latest schema, without a shuffle."""
        with overridden(self.spark, _NO_SUBSTITUTION_SETTINGS):
            return self.spark.sql(self._statement())

    def register(self, name: str) -> None:
        """Register the table in the session catalog as a view that is refreshed on every write."""
        registration_file = Location(
            self.spark, f"{self.folder}/_names/{short_hash(name)}.json"
        )
        self._define_view(name)
        if not registration_file.exists():
            registration_file.create_json(name)

    def compact(self) -> None:
        """Rewrite the table with its latest schema, so that reads no longer need type widening."""
        self._store(self.read(), self.schema(), {**self._saved(), "generations": []})
        self._update_views()

    def filled_fields(self) -> DataFrame:
        """Return each field path with its data type and the number of rows in which it is populated."""
        schema = self.schema()
        field_stats = [
            struct(
                lit(path), lit(schema.type_at(path)), count_if(schema.is_filled(path))
            )
            for path in schema.types
        ]
        fields = array(*field_stats).cast(
            "array<struct<field_path: string, data_type: string, filled_rows: bigint>>"
        )
        return self.read().agg(fields.alias("fields")).select(inline("fields"))

    def cells(self) -> DataFrame:
        """Unpivot the table to one row per record and inferred column, for consumers that need a fixed schema."""
        cells = []
        for name, kind in self.schema().columns().items():
            value = col(quoted(name))
            value_json = regexp_extract(to_json(array(value)), r"(?s)\A\[(.*)\]\z", 1)
            cells.append(
                struct(
                    lit(name),
                    lit(kind),
                    value.isNotNull(),
                    when(value.isNotNull(), value_json),
                )
            )
        cells_type = "array<struct<column_name: string, column_kind: string, is_filled: boolean, value_json: string>>"
        return self.read().select(*self.keep, inline(array(*cells).cast(cells_type)))

    def _statement(self) -> str:
        generations = self._saved()["generations"]
        latest_schema = self.schema()
        if not generations:
            raise FileNotFoundError(f"no table has been written at {self.folder}")
        folder = escape_glob(Location(self.spark, self.folder).qualified())
        return " UNION ALL ".join(
            latest_schema.widening_sql(
                JsonSchema(generation["types"], self.keep),
                "parquet." + quoted(f"{folder}/{{{','.join(generation['names'])}}}"),
            )
            for generation in generations
        )

    def _update_views(self) -> None:
        for filename in Location(self.spark, f"{self.folder}/_names").children():
            if filename.endswith(".json"):
                self._define_view(
                    Location(self.spark, f"{self.folder}/_names/{filename}").read_json()
                )

    def _define_view(self, name: str) -> None:
        if self._saved()["generations"]:
            with overridden(self.spark, _NO_SUBSTITUTION_SETTINGS):
                CatalogName(self.spark, name, self.folder).define_view(
                    self._statement()
                )

    def _saved(self) -> dict[str, Any]:
        return self._folders.description() or {"generations": [], "progress": {}}

    def _store(
        self, df: DataFrame, schema: JsonSchema, metadata: dict[str, Any]
    ) -> None:
        version = self._folders.write(df)
        generations = metadata["generations"]
        if not generations or generations[-1]["types"] != schema.types:
            generations.append(
                {"types": schema.types, "schema": df.schema.jsonValue(), "names": []}
            )
        generations[-1]["names"].append(version)
        self._folders.commit(version, metadata)
