"""Pipeline from files to typed invoice fields, run as six streaming tables, a single stream or a batch job."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billfold.operators.convert import (
    Converter,
    explode_conversion_attempts,
    convert_files,
    with_conversion,
)
from billfold.operators.extract import Extractor, LabelExtractor, apply_result_schema
from billfold.operators.ingest import (
    ingest_files,
    deduplicate_by_content,
    readable_files,
    with_file_type,
)
from billfold.operators.parse import (
    LINEAGE_COLUMNS,
    BuiltinParser,
    Parser,
    extract_texts,
    parse_files,
)
from billfold.session import batch_limit_options, use_default_settings
from billfold.sources.versioned import VersionFolders, VersionedTable
from billfold.streaming.evolution import EvolvingTable
from billfold.streaming.sinks import AppendTable

STAGES = (
    "file_ingest",
    "file_convert",
    "file_parse",
    "text_extract",
    "info_extract",
    "info_parse",
)

_STAGE_SETTINGS = {
    # Without this, Spark ignores the sort order of stored replies and re-sorts them for the join in every micro-batch.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Without this, shuffle files from a stage's last micro-batch stay on disk while downstream stages run.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class InvoiceFlow:
    """An invoice pipeline that writes its tables and checkpoints to the ``output`` folder.

    ``extensions`` maps file extensions to MIME types. ``converters`` defaults to the parser's converters; if empty,
    only the original bytes are parsed. With schema inference, objects at the paths in ``maps`` are stored as maps.
    ``carried`` lists extra file columns to pass through to the final table along with the lineage columns, which
    avoids a join back to the ingest table. These columns cannot change after the first run.
    """

    spark: SparkSession
    output: str
    extensions: DataFrame
    parser: Parser = BuiltinParser()
    extractor: Extractor = LabelExtractor()
    converters: Sequence[Converter] | None = None
    maps: Sequence[str] = ()
    carried: Sequence[str] = ()

    def table(self, stage: str) -> AppendTable | EvolvingTable:
        """Return the table for one of the ``STAGES``. The last one infers its schema if the extractor declares none."""
        version = self._refreshes().description().get(STAGES[STAGES.index(stage)])
        folder = (
            f"{self.output}/{stage}-{version}" if version else f"{self.output}/{stage}"
        )
        if stage == "info_parse" and self.extractor.result_schema is None:
            return EvolvingTable(
                self.spark, folder, ["content_hash", "path", *self.carried], self.maps
            )
        if stage == "file_parse":
            return AppendTable(
                self.spark,
                folder,
                {"quality": "silver", "converted_types": self._converted_types()},
            )
        return AppendTable(self.spark, folder)

    def run(
        self, files: DataFrame, every: str | None = None, through: str = STAGES[-1]
    ) -> list[StreamingQuery]:
        """Stream files through the stages, each with its own table and checkpoint.

        By default, the stages process all available data in sequence and then stop. With a trigger interval such
        as '1 minute', they all run continuously and the caller awaits or stops the returned queries.
        """
        return self._start(STAGES[: STAGES.index(through) + 1], files, every)

    def refresh(self, from_stage: str) -> None:
        """Rebuild a stage and all downstream stages from the upstream tables, e.g. after a configuration change.

        The flow must be stopped. Rebuilt stages move to new folders with fresh checkpoints; the old folders are
        left for a retention job. If the refresh is interrupted, the next regular run completes it.
        """
        stages_to_rebuild = STAGES[STAGES.index(from_stage) :]
        if stages_to_rebuild == STAGES:
            raise ValueError(
                "the ingest stage has no table before it; run the flow into a new output instead"
            )
        refreshes = self._refreshes()
        version = refreshes.next_name()
        refreshes.commit(
            version,
            refreshes.description() | dict.fromkeys(stages_to_rebuild, int(version)),
        )
        self._start(stages_to_rebuild, None, None)

    def has_been_refreshed(self) -> bool:
        """Return whether any stage has ever been rebuilt."""
        return bool(self._refreshes().description())

    def log_conversions(self, every: str | None = None) -> AppendTable:
        """Stream conversion attempts into a log table, one row per attempt, and return that table."""
        convert_table = self.table("file_convert")
        log_table = AppendTable(self.spark, f"{convert_table.folder}_log")
        log_table.append(
            explode_conversion_attempts(
                convert_table.stream(**batch_limit_options(self.spark))
            ),
            every,
        )
        return log_table

    def run_fused(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        """Stream files directly into ``fused_table``, with no stage tables, no joins and one deduplication state."""
        return self.fused_table().append(self.invoices(self.texts(files)), every)

    def fused_table(self) -> AppendTable:
        """Return the table that ``run_fused`` appends to."""
        return AppendTable(self.spark, f"{self.output}/fused")

    def backfill(self, files: DataFrame) -> DataFrame:
        """Process an archive in one batch, overwriting the text and invoice tables of any previous backfill."""
        texts = (
            VersionedTable(self.spark, f"{self.output}/backfill/texts")
            .replace(self.texts(files))
            .read()
        )
        return (
            VersionedTable(self.spark, f"{self.output}/backfill/invoices")
            .replace(self.invoices(texts))
            .read()
        )

    def texts(self, files: DataFrame) -> DataFrame:
        """Run the first four stages in one pass, returning lineage, ``mime_type`` and ``text`` per content hash.

        A cheap parser runs before deduplication, so only text is shuffled. An expensive parser runs after
        deduplication, so each content is parsed once at the cost of shuffling the raw bytes.
        """
        hashed = readable_files(files)
        typed = with_file_type(
            hashed if self.parser.is_cheap else deduplicate_by_content(hashed),
            self.extensions,
        )
        converted = with_conversion(typed, self._converters())
        texts = self.parser.with_text(converted).select(
            *self._lineage(), "mime_type", "text"
        )
        return deduplicate_by_content(texts) if self.parser.is_cheap else texts

    def invoices(self, texts: DataFrame) -> DataFrame:
        """Run the last two stages in one pass, replacing each text with its typed fields or extraction error."""
        if self.extractor.result_schema is None:
            raise ValueError(
                "an extractor without a declared schema needs the staged flow"
            )
        passthrough_cols = [name for name in texts.columns if name != "text"]
        return apply_result_schema(
            self.extractor.extract(texts),
            self.extractor.result_schema,
            passthrough_cols,
        )

    def register(self, database: str) -> None:
        """Register each stage table in the catalog under its stage name. The flow must have run already."""
        for stage in STAGES:
            self.table(stage).register(f"{database}.{stage}")

    def _start(
        self, stages: Sequence[str], files: DataFrame | None, every: str | None
    ) -> list[StreamingQuery]:
        if (
            self.table("file_parse").properties()["converted_types"]
            != self._converted_types()
        ):
            raise ValueError(
                "the converters now take other types; refresh the flow from file_convert"
            )
        queries = []
        try:
            with use_default_settings(self.spark, _STAGE_SETTINGS):
                for stage in stages:
                    queries.append(
                        self.table(stage).append(self._rows_for(stage, files), every)
                    )
        except BaseException:
            for query in queries:
                query.stop()
            raise
        return queries

    def _rows_for(self, stage: str, files: DataFrame | None) -> DataFrame:
        def read_upstream(name: str, calls_model: bool = False) -> DataFrame:
            return self.table(name).stream(
                **batch_limit_options(self.spark, calls_model)
            )

        match stage:
            case "file_ingest":
                return ingest_files(files, self.extensions)
            case "file_convert":
                return convert_files(read_upstream("file_ingest"), self._converters())
            case "file_parse":
                input_streams = (
                    read_upstream(name, self.parser.calls_model)
                    for name in ("file_ingest", "file_convert")
                )
                return parse_files(
                    *input_streams, self.parser, self._converters(), self._lineage()
                )
            case "text_extract":
                return extract_texts(read_upstream("file_parse"), self._lineage())
            case "info_extract":
                return self.extractor.extract(
                    read_upstream("text_extract", self.extractor.calls_model)
                )
            case _ if self.extractor.result_schema is None:
                return read_upstream("info_extract")
            case _:
                return apply_result_schema(
                    read_upstream("info_extract"),
                    self.extractor.result_schema,
                    self._lineage(),
                )

    def _lineage(self) -> list[str]:
        return [*LINEAGE_COLUMNS, *self.carried]

    def _converters(self) -> Sequence[Converter]:
        return self.parser.converters if self.converters is None else self.converters

    def _converted_types(self) -> str:
        return ",".join(
            sorted({f"{converter.prefix}*" for converter in self._converters()})
        )

    def _refreshes(self) -> VersionFolders:
        return VersionFolders(self.spark, f"{self.output}/_refreshes")
