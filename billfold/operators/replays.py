"""Replay services that use stored replies or local parsing when no layout or language model is configured."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lit, row_number, to_json, when

from billfold.functions.binding import struct_of
from billfold.operators.columns import with_expensive_column
from billfold.operators.extract import InvoiceRuleExtractor
from billfold.operators.parse import TextLayerParser
from billfold.session import cut_lineage
from billfold.sources.endpoints import RECORDED_COLUMN, ReplayService
from billfold.sources.names import materialize_bucketed


def replay_layouts(replies: DataFrame) -> ReplayService:
    """Return a service that replays the layout model's stored reply for each content hash."""
    return _replay_by_content_hash(
        replies.select("content_hash", _recorded_response("recorded", col("parsed")))
    )


def replay_layouts_or_text_layer(replies: DataFrame) -> ReplayService:
    """Like ``replay_layouts``, but fall back to parsing the text layer of PDFs that have no stored reply."""
    service = replay_layouts(replies)
    fallback = _recorded_response(
        "text_layer",
        to_json(TextLayerParser().tree(when(isnull(RECORDED_COLUMN), col("content")))),
    )
    return ReplayService(
        lambda files: with_expensive_column(
            service.prepared(files),
            RECORDED_COLUMN,
            coalesce(RECORDED_COLUMN, fallback),
        )
    )


def replay_extractions(replies: DataFrame) -> ReplayService:
    """Answers each content with the language model's stored reply."""
    return _replay_by_content_hash(
        replies.select("content_hash", _recorded_response_from_info("recorded"))
    )


def replay_retries(retries: DataFrame) -> ReplayService:
    """Replay each content hash's stored retries in order. Input rows give their prior reply count in ``answers``."""
    retry_index = (
        row_number().over(
            Window.partitionBy("content_hash").orderBy("replied_at", "request_id")
        )
        - 1
    )
    response = _recorded_response_from_info("recorded").withField(
        "request_id", col("request_id").cast("string")
    )
    responses = retries.dropDuplicates(["request_id"]).select(
        "content_hash", retry_index.alias("answers"), response.alias(RECORDED_COLUMN)
    )
    responses = cut_lineage(responses)
    return ReplayService(
        lambda df: df.join(responses, ["content_hash", "answers"], "left")
    )


def replay_invoice_rules() -> ReplayService:
    """Return a service that extracts fields from each text using the built-in invoice rules."""
    return ReplayService(
        lambda texts: InvoiceRuleExtractor()
        .extract(texts)
        .select(*texts.columns, _recorded_response_from_info("rules"))
    )


def _replay_by_content_hash(responses: DataFrame) -> ReplayService:
    responses = materialize_bucketed(responses, "content_hash")
    return ReplayService(lambda df: df.join(responses, "content_hash", "left"))


def _recorded_response_from_info(origin: str) -> Column:
    return _recorded_response(origin, col("info.result"), col("info.error_message"))


def _recorded_response(
    origin: str, result: Column, error: Column | None = None
) -> Column:
    null_string = lit(None).cast("string")
    error = null_string if error is None else error
    return struct_of(
        result=result, error_message=error, request_id=null_string, origin=lit(origin)
    ).alias(RECORDED_COLUMN)
