"""Configure and run the pipeline on a folder from plain settings, such as command-line or scheduler arguments."""

import mimetypes
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from billfold.operators.extract import (
    Extractor,
    InvoiceRuleExtractor,
    LabelExtractor,
    LanguageModelExtractor,
    RegexExtractor,
)
from billfold.operators.parse import (
    BuiltinParser,
    LayoutModelParser,
    Parser,
    PdfFallbackParser,
    TextLayerParser,
)
from billfold.plans.flow import InvoiceFlow
from billfold.sources.endpoints import Endpoint, Service, bearer_token
from billfold.sources.files import is_arrow_accessible
from billfold.sources.folders import scan_folder, watch_folder
from billfold.sources.notices import NOTICE_BYTES_PER_BATCH, NOTICE_SCHEMA, fetch_files
from billfold.streaming.listing import FolderListing

PARSERS = {
    "builtin": BuiltinParser(),
    "pdf": PdfFallbackParser(),
    "text-layer": TextLayerParser(),
}
EXTRACTORS = {
    "labels": LabelExtractor(),
    "invoice": InvoiceRuleExtractor(),
    "contacts": RegexExtractor(),
}

# Spark config keys that configure the models for the built-in jobs.
LAYOUT_MODEL_SETTING = "spark.billfold.layoutModel"
LANGUAGE_MODEL_SETTING = "spark.billfold.languageModel"
TOKEN_FILE_SETTING = "spark.billfold.tokenFile"

_REQUIRED_SETTINGS = (
    "root",
    "catalog",
    "schema",
    "volume",
    "output",
    "parser",
    "extractor",
)
_URL_SCHEMES = ("http://", "https://")


@dataclass(frozen=True, kw_only=True)
class ModelSettings:
    """Parser and extractor configuration for a pipeline.

    ``parser`` is a key in ``PARSERS`` or the URL of a layout model. The model receives ``parser_options`` with every
    scan, or with every file if ``scans_only`` is false. ``extractor`` is a key in ``EXTRACTORS`` or the ``URL#model``
    of a language model, which receives ``prompt``. With ``infer_columns``, the schema is inferred from its responses,
    and objects at the paths in ``maps`` are typed as maps. Requests use the bearer token in ``token_file``, a path on
    the executors. At most ``max_tasks`` tasks per stage call a model.
    """

    parser: str | Parser | Service = "builtin"
    parser_options: Mapping[str, str] = field(default_factory=dict)
    scans_only: bool = True
    extractor: str | Extractor | Service = ""
    prompt: str | None = None
    infer_columns: bool = False
    maps: Sequence[str] = ()
    token_file: str | None = None
    max_tasks: int | None = None

    def chosen_parser(self) -> Parser:
        """Return the configured parser."""
        match self.parser:
            case Parser():
                return self.parser
            case Service():
                return LayoutModelParser(
                    self.parser, self.parser_options, self.scans_only
                )
            case url if url.startswith(_URL_SCHEMES):
                return LayoutModelParser(
                    self._endpoint(url), self.parser_options, self.scans_only
                )
            case name if name in PARSERS:
                return PARSERS[name]
        raise ValueError(f"the parser must be a URL or one of: {', '.join(PARSERS)}")

    def chosen_extractor(self) -> Extractor:
        """Return the configured extractor."""
        match self.extractor:
            case Service():
                model = LanguageModelExtractor(self.extractor, prompt=self.prompt)
            case str(setting) if (
                setting.startswith(_URL_SCHEMES) and setting.partition("#")[2]
            ):
                url, name = setting.split("#", 1)
                model = LanguageModelExtractor(self._endpoint(url), name, self.prompt)
            case _ if self.infer_columns or self.prompt:
                raise ValueError(
                    "a prompt and inferred columns need a language model, written as URL#model"
                )
            case Extractor():
                return self.extractor
            case name if name in EXTRACTORS:
                return EXTRACTORS[name]
            case _:
                raise ValueError(
                    f"the extractor must be URL#model or one of: {', '.join(EXTRACTORS)}"
                )
        return replace(model, result_schema=None) if self.infer_columns else model

    def _endpoint(self, url: str) -> Endpoint:
        headers = partial(bearer_token, self.token_file) if self.token_file else dict
        return Endpoint(url, headers, max_tasks=self.max_tasks)


@dataclass(frozen=True, kw_only=True)
class FlowSettings(ModelSettings):
    """Input and output locations for a pipeline, in addition to its model settings.

    Files are read from ``root/catalog/schema/volume``, or from ``subfolder`` within it. They are discovered by
    directory listing, unless ``notices`` points to a folder of Parquet file notifications. Settings are validated on
    construction, before any work starts.
    """

    root: str = ""
    catalog: str = ""
    schema: str = ""
    volume: str = "files"
    subfolder: str = ""
    notices: str | None = None
    output: str = ""

    def __post_init__(self) -> None:
        missing = [
            name
            for name in _REQUIRED_SETTINGS
            if not str(getattr(self, name) or "").strip()
        ]
        if missing:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        if f"{self.output.rstrip('/')}/".startswith(f"{self.volume_folder}/"):
            raise ValueError(
                "the output must lie outside the volume, or the flow would ingest its own tables"
            )
        self.chosen_parser()
        self.chosen_extractor()

    @property
    def volume_folder(self) -> str:
        """The base directory that file paths are relative to."""
        return "/".join([self.root.rstrip("/"), self.catalog, self.schema, self.volume])

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the input files as a batch DataFrame."""
        if not self.notices:
            return scan_folder(spark, self.volume_folder, self.subfolder)
        notifications = spark.read.schema(NOTICE_SCHEMA).parquet(self.notices)
        return fetch_files(notifications, self.volume_folder, self.subfolder)

    def watch(self, spark: SparkSession, listing_dir: str | None = None) -> DataFrame:
        """Read the input files as a stream; ``listing_dir`` is passed to ``watch_folder``."""
        if not self.notices:
            return watch_folder(spark, self.volume_folder, self.subfolder, listing_dir)
        reader = spark.readStream.schema(NOTICE_SCHEMA).option(
            "maxBytesPerTrigger", NOTICE_BYTES_PER_BATCH
        )
        return fetch_files(
            reader.parquet(self.notices), self.volume_folder, self.subfolder
        )

    def flow(
        self, spark: SparkSession, extensions: DataFrame | None = None
    ) -> InvoiceFlow:
        """Build the pipeline from these settings."""
        extensions = (
            load_default_extensions(spark) if extensions is None else extensions
        )
        parser = self.chosen_parser()
        extractor = self.chosen_extractor()
        return InvoiceFlow(
            spark, self.output, extensions, parser, extractor, maps=self.maps
        )


def run_from_folder(
    spark: SparkSession,
    settings: FlowSettings,
    extensions: DataFrame | None = None,
    every: str | None = None,
) -> InvoiceFlow:
    """Stream a volume's files through all stages. Later runs process only newly arrived files.

    The executors list the volume into a table alongside the stage tables; with ``every``, an additional query keeps
    that listing up to date. A volume that only Spark can access falls back to Spark's file source. A pipeline keeps
    the file discovery mode of its first run.
    """
    flow = settings.flow(spark, extensions)
    listing = FolderListing(spark, f"{settings.output}/_listing")
    volume_dir = settings.volume_folder
    is_first_run = not flow.table("file_ingest").exists()
    if settings.notices or not (
        listing.exists() or (is_first_run and is_arrow_accessible(spark, volume_dir))
    ):
        flow.run(settings.watch(spark), every)
        return flow
    listing.update(volume_dir, settings.subfolder)
    flow.run(settings.watch(spark, listing.folder), every)
    if every:
        listing.keep_updated(volume_dir, settings.subfolder, every)
    return flow


def resolve_model_settings(spark: SparkSession, **overrides: Any) -> ModelSettings:
    """Read the models and token file from the session config, then apply any ``overrides`` that are not None."""
    conf_keys = {
        "parser": LAYOUT_MODEL_SETTING,
        "extractor": LANGUAGE_MODEL_SETTING,
        "token_file": TOKEN_FILE_SETTING,
    }
    session_conf = {name: spark.conf.get(key, "") for name, key in conf_keys.items()}
    return ModelSettings(
        **session_conf
        | {name: value for name, value in overrides.items() if value is not None}
    )


def load_default_extensions(spark: SparkSession) -> DataFrame:
    """Return Python's built-in mapping of file extensions to MIME types, for pipelines that do not supply their own."""
    mime_types = mimetypes.MimeTypes().types_map[True]
    extensions = [extension.removeprefix(".") for extension in mime_types]
    return spark.createDataFrame(
        pa.table({"extension": extensions, "mime_type": list(mime_types.values())})
    )
