"""Stage rows from batch jobs for streaming queries, deduplicated by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, sha2

from billfold.operators.extract import Extractor
from billfold.operators.pages import assemble_pages
from billfold.session import batch_limit_options, cut_lineage
from billfold.sources.storage import Location, escape_glob
from billfold.streaming.sinks import AppendTable


class Inbox:
    """A staging folder that batch jobs append to and a stream reads. Writes are idempotent per key."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        Location(spark, folder).create_folder()

    def deliver(self, df: DataFrame) -> None:
        """Append the rows whose keys are not already staged. Keys must be unique within ``df``."""
        existing_df = self.spark.read.schema(self.schema).parquet(
            escape_glob(self.folder)
        )
        new_df = df.join(existing_df.select(self.key), self.key, "left_anti")
        new_df.select(existing_df.columns).write.mode("append").parquet(self.folder)

    def stream(self, calls_model: bool = False) -> DataFrame:
        """Read the staged rows as a stream, using smaller micro-batches if the query calls a model."""
        reader = self.spark.readStream.schema(self.schema).options(
            **batch_limit_options(self.spark, calls_model)
        )
        return reader.parquet(escape_glob(self.folder))


def extract_from_pages(
    pages: DataFrame, extractor: Extractor, folder: str
) -> DataFrame:
    """Assemble decoded pages into documents, stream them through an extractor and return each one's current reply.

    Pages are assembled in batch because a stream cannot tell when a document is complete. Reruns on the same folder
    are incremental: only new documents and those whose text has changed are extracted, each as a new ``version``.
    """
    spark = pages.sparkSession
    version = sha2(concat("content_hash", sha2("text", 256)), 256).alias("version")
    documents = cut_lineage(
        assemble_pages(pages).select("content_hash", "text", version)
    )
    inbox = Inbox(
        spark,
        f"{folder}/texts",
        "content_hash string, text string, version string",
        "version",
    )
    inbox.deliver(documents)
    replies_table = AppendTable(spark, f"{folder}/info_extract")
    replies_table.append(extractor.extract(inbox.stream(extractor.calls_model)))
    return replies_table.read().join(
        documents.select("version"), "version", "left_semi"
    )
