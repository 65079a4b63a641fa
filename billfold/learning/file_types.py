"""File type classification from raw bytes, including formats that no signature rule covers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    decode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

from billfold.functions.files import has_bytes
from billfold.functions.text import is_plain_text
from billfold.learning.classifier import (
    FeatureClassifier,
    feature,
    is_held_out,
    log2_bucket,
)
from billfold.operators.ingest import compute_per_content, readable_files
from billfold.session import cut_lineage

_TAG_OR_PUNCTUATION = r"\p{Punct}(?:(?<=<)/?\w+|[\p{Punct}&&[^<]]*\s?)"

# Byte ranges whose relative frequencies distinguish text, pixel data, padding and compressed data.
_BYTE_CLASSES = (r"\x00", r"\x01-\x1f", r"\x20-\x7e", r"\x80-\xff")


def byte_features(content: Column) -> Column:
    """Extract features from a file's header, trailer, size and byte distribution, plus tags and punctuation for text."""
    decoded = decode(content, "ISO-8859-1")
    is_text = ~decoded.rlike(r"[\x00-\x08]")
    syntax_tokens = regexp_extract_all(decoded, lit(_TAG_OR_PUNCTUATION), 0)
    base_features = array(
        *(
            feature("starts", F.hex(substring(content, 1, count)))
            for count in range(1, 9)
        ),
        *(
            feature("ends", F.hex(substring(content, -count, count)))
            for count in (1, 2, 4, 6)
        ),
        *(
            feature(f"byte{position}", F.hex(substring(content, position, 2)))
            for position in range(9, 41, 2)
        ),
        *(
            feature(f"share{byte_class}", _quantize_byte_fraction(decoded, byte_class))
            for byte_class in _BYTE_CLASSES
        ),
        feature("size", log2_bucket(length(content))),
        feature("utf8", is_plain_text(content)),
    )
    return array_union(
        base_features, when(is_text, syntax_tokens).otherwise(array(lit("binary")))
    )


def train_file_types(
    classifier: FeatureClassifier, files_df: DataFrame, labels_df: DataFrame
) -> None:
    """Train on labeled files outside the holdout set, deduplicated by content hash and label."""
    train_files_df = readable_files(files_df.filter(has_bytes(col("content")))).filter(
        ~is_held_out()
    )
    examples_df = (
        train_files_df.select(
            "path", "content_hash", byte_features(col("content")).alias("features")
        )
        .join(labels_df.withColumnRenamed("mime_type", "label"), "path")
        .dropDuplicates(["content_hash", "label"])
    )
    classifier.train(cut_lineage(examples_df.select("features", "label")))


def predict_file_types(classifier: FeatureClassifier, files_df: DataFrame) -> DataFrame:
    """Return a ``predicted_type`` for each distinct non-empty content, scored in the task that reads the file."""
    content = col("content")
    features_df = files_df.filter(has_bytes(content)).select(
        content, byte_features(content).alias("features")
    )
    return compute_per_content(
        classifier.predict(features_df, "predicted_type"), "predicted_type"
    )


def _quantize_byte_fraction(decoded: Column, byte_class: str) -> Column:
    return F.round(
        4 * length(regexp_replace(decoded, f"[^{byte_class}]++", "")) / length(decoded)
    )
