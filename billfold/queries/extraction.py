"""Jobs that extract fields from document text."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from billfold.functions.files import PDF_SIGNATURE, starts_with
from billfold.functions.text import is_plain_text
from billfold.operators.columns import with_expensive_column
from billfold.operators.documents import extract_layout_texts
from billfold.operators.extract import (
    CONTACT_PATTERNS,
    INVOICE_LABEL_ALIASES,
    Extractor,
    InvoiceRuleExtractor,
    LabelExtractor,
    LanguageModelExtractor,
    RegexExtractor,
    apply_result_schema,
)
from billfold.operators.ingest import compute_per_content
from billfold.operators.invoices import all_serials, flatten_headers
from billfold.operators.pages import item_rows
from billfold.operators.quality import find_unknown_labels
from billfold.operators.replays import replay_invoice_rules, replay_retries
from billfold.plans.resending import ExtractionRetrier
from billfold.plans.settings import resolve_model_settings
from billfold.session import new_work_folder
from billfold.sources.tables import read_table, read_tables
from billfold.streaming.inbox import extract_from_pages


def kie_contacts(
    spark: SparkSession, data_dir: str, patterns: Mapping[str, str] = CONTACT_PATTERNS
) -> DataFrame:
    """Extract all matches of each pattern, by default email and IPv4 addresses, from each distinct text file."""
    content = col("content")
    files = read_table(spark, data_dir, "volume_files")
    text_files = files.filter(
        ~starts_with(content, PDF_SIGNATURE) & is_plain_text(content)
    )
    matches = with_expensive_column(
        text_files, "found", RegexExtractor(patterns).fields(content.cast("string"))
    )
    return compute_per_content(matches.filter(col("found").isNotNull()), "found.*")


def kie_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract line items and their serial numbers from each archived document, across page breaks."""
    return item_rows(read_table(spark, data_dir, "page_texts"))


def kie_extract(
    spark: SparkSession, data_dir: str, extractor: Extractor = LabelExtractor()
) -> DataFrame:
    """Run an extractor over the text of each layout response in batch, returning its JSON result or its error."""
    texts = extract_layout_texts(read_table(spark, data_dir, "parser_replies"))
    return extractor.extract(texts).select("content_hash", "info.*")


def kie_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract full invoices from the text of each layout response using only rules, and return their typed headers."""
    extractor = InvoiceRuleExtractor()
    extracted = extractor.extract(
        extract_layout_texts(read_table(spark, data_dir, "parser_replies"))
    )
    invoices = apply_result_schema(extracted, extractor.result_schema, ["content_hash"])
    return flatten_headers(
        invoices.filter(col("error_message").isNull()),
        array_size("lineItems").alias("line_count"),
        array_size(all_serials()).alias("serial_count"),
    )


def unknown_labels(
    spark: SparkSession,
    data_dir: str,
    wordings: Mapping[str, Sequence[str]] = INVOICE_LABEL_ALIASES,
) -> DataFrame:
    """List the labels in documents that the invoice rules do not recognize, with a document count for each."""
    known_labels = [label for aliases in wordings.values() for label in aliases]
    return find_unknown_labels(
        extract_layout_texts(read_table(spark, data_dir, "parser_replies")),
        known_labels,
    )


def model_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | LanguageModelExtractor | None = None,
) -> DataFrame:
    """Ask a language model for the invoice in each archived document once, and store its JSON or its error.

    The model is the argument or else ``spark.billfold.languageModel``, written as ``URL#model``. Without
    either, each request is answered by the built-in invoice rules; ``origin`` tells which did.
    """
    settings = resolve_model_settings(spark, extractor=model)
    extractor = replace(
        settings, extractor=settings.extractor or replay_invoice_rules()
    ).chosen_extractor()
    pages = read_table(spark, data_dir, "page_texts")
    responses = extract_from_pages(
        pages, extractor, output or new_work_folder(spark, "model-replies")
    )
    return responses.select("content_hash", "origin", "info.*")


def extraction_resend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | LanguageModelExtractor | None = None,
    calls: int = 5,
) -> DataFrame:
    """Send documents without a usable extraction to the language model again, and never one that has its answer.

    The model is chosen as in ``model_extract``, and gets a document up to ``calls`` times in a run. Without one, the
    stored retries answer in turn until none is left.
    """
    layouts, initial_responses = read_tables(
        spark, data_dir, "parser_replies", "extractor_replies"
    )
    settings = resolve_model_settings(spark, extractor=model)
    retrier = ExtractionRetrier(
        spark, output or new_work_folder(spark, "resent-replies")
    )
    if settings.extractor:
        extractor = settings.chosen_extractor()
        outage_tolerant_extractor = replace(
            extractor, service=replace(extractor.service, reports_outages=True)
        )
        retrier.run(
            extract_layout_texts(layouts),
            initial_responses,
            outage_tolerant_extractor,
            calls,
        )
    else:
        replay_extractor = LanguageModelExtractor(
            replay_retries(read_table(spark, data_dir, "extractor_retries"))
        )
        retrier.run(
            extract_layout_texts(layouts),
            initial_responses,
            replay_extractor,
            calls=None,
        )
    return retrier.report().withColumn(
        "request_id", col("request_id").try_cast("bigint")
    )
