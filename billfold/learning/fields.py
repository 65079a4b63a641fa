"""Key field extraction, trained on manually entered labels.

Every token containing a digit is a candidate, and is parsed in each applicable way: verbatim, as a date
or as an amount. Training counts how often each cue (the preceding text or the token's shape) yields the labeled value.
For each field, prediction selects the candidate with the most reliable cue. No cues are hard-coded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    max_by,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from billfold.functions.text import clean_lines, matches_entirely
from billfold.functions.values import DATE_FORMATS, decorated_amount, parse_date
from billfold.learning.classifier import feature, is_held_out
from billfold.operators.columns import explode_with_position
from billfold.operators.groups import join_salted_lookup
from billfold.operators.invoices import key_fields
from billfold.operators.labels import current_labels
from billfold.sources.versioned import VersionedTable

# Broadcast the rules table if its estimated in-memory size is at most this many bytes.
BROADCAST_BYTES = 16 << 20

_RULE_OVERHEAD_BYTES = 100
_CUE_BUCKETS = 1 << 22


class FieldModel:
    """A persisted rules table scoring how reliably each ``cue`` and parser (``reading``) predicts each field."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder)

    def train(
        self, texts_df: DataFrame, labels_df: DataFrame, min_reliability: float = 0.5
    ) -> None:
        """Train on labeled documents outside the holdout set, and save the rules that meet ``min_reliability``."""
        # The collected list stays small: a document has at most one current label for each of the few key fields.
        ground_truth_df = (
            current_labels(labels_df.filter(~is_held_out()))
            .groupBy("content_hash")
            .agg(collect_list(struct("field_name", "field_value")).alias("answers"))
        )
        parsed_values = [
            struct(lit(name).alias("reading"), value.alias("value"))
            for name, value in _build_value_parsers().items()
        ]
        examples_df = (
            _candidates(
                texts_df.filter(~is_held_out()).join(ground_truth_df, "content_hash")
            )
            .select("cues", "answers", inline(array(*parsed_values)))
            .dropna(subset="value")
            .select("reading", "value", "answers", explode_outer("cues").alias("cue"))
            .select("cue", "reading", "value", inline("answers"))
        )
        # Smooth with one extra miss so that frequent cues outrank cues that were correct only a few times.
        reliability = count_if(col("value") == col("field_value")) / (F.count("*") + 1)
        rules_df = examples_df.groupBy("cue", "reading", "field_name").agg(
            reliability.alias("reliability")
        )
        self.table.replace(rules_df.filter(col("reliability") >= min_reliability))

    def predict(
        self, texts_df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return a ``predicted_value`` for each document and key field, or null where no rule matches."""
        field_names = list(key_fields())
        candidates_df = _candidates(texts_df).select(
            "content_hash", "place", "word", explode_outer("cues").alias("cue")
        )
        parsed_value = coalesce(
            *(
                when(col("reading") == name, value)
                for name, value in _build_value_parsers().items()
            )
        )
        rank = when(
            col("value").isNotNull(), struct("reliability", -col("place"), "value")
        )
        best_values_df = (
            _join_rules(candidates_df, self.table.read(), broadcast_bytes)
            .withColumn("value", parsed_value)
            .groupBy("content_hash")
            .agg(
                *(
                    max_by("value", when(col("field_name") == name, rank)).alias(name)
                    for name in field_names
                )
            )
        )
        predictions_df = texts_df.select("content_hash").join(
            best_values_df, "content_hash", "left"
        )
        return predictions_df.unpivot(
            "content_hash", field_names, "field_name", "predicted_value"
        )


def _join_rules(
    candidates_df: DataFrame, rules_df: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Join candidates to rules on ``cue``.

    A document has hundreds of cues and few match a rule, so the rules are broadcast. If they are too large, only their
    cue hash buckets are broadcast, to prefilter the candidates before a salted shuffle join.
    """
    estimated_bytes = (
        rules_df.agg(F.sum(octet_length("cue") + _RULE_OVERHEAD_BYTES)).first()[0] or 0
    )
    if estimated_bytes <= broadcast_bytes:
        return candidates_df.join(broadcast(rules_df), "cue")
    bucket = pmod(xxhash64("cue"), lit(_CUE_BUCKETS))
    rule_buckets_df = broadcast(rules_df.select(bucket.alias("bucket")).distinct())
    prefiltered_df = candidates_df.join(
        rule_buckets_df, bucket == col("bucket"), "left_semi"
    )
    return join_salted_lookup(
        prefiltered_df, rules_df, ["cue"], spread_by="content_hash"
    )


def _candidates(texts_df: DataFrame) -> DataFrame:
    """Return one row per ``word`` containing a digit, with its position (``place``) and ``cues``."""
    # Each segment is a candidate word plus the text since the previous candidate.
    segments = regexp_extract_all(
        _normalize_spacing(col("text")), lit(r"\G\D*+[^ ]++"), 0
    )
    segment, word = col("stretch"), col("word")
    preceding_text = btrim(left(segment, length(segment) - length(word)), lit(" \n"))
    cues = array(
        feature("line", col("line")),
        *(
            feature(f"last{count}", substring_index("line", " ", -count))
            for count in (1, 2)
        ),
        feature(
            "shape",
            regexp_replace(translate(word, "012345678", "9" * 9), r"\p{L}{2,}", "AA"),
        ),
    )
    return (
        explode_with_position(texts_df, segments, "place", "stretch")
        .withColumn("word", substring_index(segment, " ", -1))
        .withColumn("line", lower(ltrim(substring_index(preceding_text, "\n", -1))))
        .select(*texts_df.drop("text").columns, "place", word, cues.alias("cues"))
    )


def _normalize_spacing(text: Column) -> Column:
    """Put a single space between words, including an adjacent label and value. Markup tags become line breaks."""
    lines = clean_lines(regexp_replace(text, "</?[A-Za-z][^<>]*+>", "\n"))
    padded = replace(lines, lit("\n"), lit(" \n "))
    return regexp_replace(padded, r"\h++|([:#])(?<!\d.)\h*+", "$1 ")


def _build_value_parsers() -> dict[str, Column]:
    """Return named expressions that parse ``word`` into a string in label format, or null if not applicable."""
    word = col("word")
    has_cents = word.rlike(r"[.,]\d\d\D*\z")
    is_local_date = matches_entirely(
        word, "|".join(pattern for pattern, _ in DATE_FORMATS.values())
    )
    parsers = {
        "as it stands": when(~is_local_date, word),
        "1,234.50": when(has_cents, decorated_amount(word)),
        "1.234,50": when(has_cents, decorated_amount(translate(word, ".,", ",."))),
        **{
            date_format: when(
                matches_entirely(word, pattern), parse_date(word, date_format)
            )
            for date_format, (pattern, _) in DATE_FORMATS.items()
        },
    }
    return {name: value.cast("string") for name, value in parsers.items()}
