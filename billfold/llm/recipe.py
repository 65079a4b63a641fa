"""Configuration for the predefined jobs and the corpus pipeline: tokenizer, context length, sharding and data mixture."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from billfold.llm.mixing import MixtureConfig
from billfold.llm.tokens import Encoder

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
END_ID = 0

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

# Curated sources by domain. All other sources default to the web domain.
CURATED_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "science": ["src4", "src5", "src6"],
    "news": ["src7", "src8", "src9", "src10"],
}
MIXTURE = MixtureConfig(
    {
        "domain": {"web": 0.45, "books": 0.2, "science": 0.2, "news": 0.15},
        "lang": {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.18},
        "source": {},
    },
    share=0.8,
    max_epochs=2,
    default_weight=0.05,
)


def load_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the tokenizer from ``tokenizer_dir``, defaulting to the directory set in ``TOKENIZER_DIR``."""
    return Encoder.from_file(VOCABULARY, tokenizer_dir, by_word=True)


def source_domain() -> Column:
    """Map a document's ``source`` to its ``domain``."""
    curated_cases = (
        when(col("source").isin(sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return coalesce(*curated_cases, lit("web")).alias("domain")
