"""Sending documents that lack a usable extraction to the language model again."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from billfold.functions.text import has_text
from billfold.functions.variants import parse_object
from billfold.operators.extract import LanguageModelExtractor
from billfold.operators.replies import is_usable
from billfold.session import cut_lineage
from billfold.sources.versioned import VersionedTable

# Prefixes of transient service errors, which are unrelated to the document itself.
TRANSIENT_ERROR_PATTERN = r"\A(?:RATE_LIMITED|UNAVAILABLE):"

_COLUMNS = ["content_hash", "status", "answers", "request_id", "info"]
_RETRYABLE_STATUSES = ["waiting", "failed"]


class ExtractionRetrier:
    """Maintain a table of each document's current response, retrying the unusable ones on every run.

    ``status`` is 'answered' if the initial response was usable. Otherwise it is 'waiting' until a retry response is
    stored, and then 'recovered' or 'failed'. ``answers`` counts all retry responses, including transient errors.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder, ["content_hash"])

    def run(
        self,
        texts: DataFrame,
        initial_responses: DataFrame,
        model: LanguageModelExtractor,
        calls: int | None,
    ) -> None:
        """Retry each pending document until it gets a usable response, no response, or ``calls`` attempts in this run.

        Each pass is committed before the next begins, so an interrupted run repeats at most one pass of model calls.
        """
        texts = texts.filter(has_text(col("text")))
        self._admit(texts, initial_responses)
        pending = (
            self.table.read()
            .filter(col("status").isin(_RETRYABLE_STATUSES))
            .join(texts, "content_hash")
        )
        for _ in itertools.islice(itertools.count(), calls):
            responses = cut_lineage(
                model.ask(pending).filter(col("answer").isNotNull())
            )
            if responses.isEmpty():
                return
            updated = _apply_retry_response(responses)
            self.table.upsert(updated.select(_COLUMNS))
            pending = updated.filter(col("status").isin(_RETRYABLE_STATUSES)).select(
                *_COLUMNS, "text"
            )

    def report(self) -> DataFrame:
        """Return the documents that needed a retry, each with its latest retry response, ignoring transient errors."""
        retry_response = when(col("status") != "waiting", col("info")).alias("reply")
        retried = self.table.read().filter(col("status") != "answered")
        return retried.select(*_COLUMNS[:-1], retry_response).select(
            *_COLUMNS[:-1], "reply.*"
        )

    def _admit(self, texts: DataFrame, initial_responses: DataFrame) -> None:
        """Insert new documents, and mark pending ones as answered if a usable initial response arrived late."""
        updates = texts.join(
            initial_responses.select("content_hash", "info"), "content_hash", "left"
        ).withColumns(
            {
                "status": when(is_usable(), "answered").otherwise("waiting"),
                "answers": lit(0).cast("bigint"),
                "request_id": lit(None).cast("string"),
            }
        )
        if self.table.exists():
            existing = self.table.read().select(
                "content_hash", col("status").alias("stored")
            )
            is_late_response = (col("status") == "answered") & col("stored").isin(
                _RETRYABLE_STATUSES
            )
            updates = updates.join(existing, "content_hash", "left").filter(
                isnull("stored") | is_late_response
            )
        self.table.upsert(updates.select(_COLUMNS))


def _apply_retry_response(responses: DataFrame) -> DataFrame:
    response = col("answer")
    usable = col("usable")
    is_transient_error = ~usable & response["error_message"].rlike(
        TRANSIENT_ERROR_PATTERN
    )
    updates = {
        "status": when(usable, "recovered").otherwise("failed"),
        "request_id": response["request_id"],
        "info": response.dropFields("request_id"),
    }
    return responses.withColumn(
        "usable", parse_object(response["result"]).isNotNull()
    ).withColumns(
        {"answers": col("answers") + 1}
        | {
            name: when(is_transient_error, col(name)).otherwise(value)
            for name, value in updates.items()
        }
    )
