"""Fifth and sixth stage: pull key fields out of each text as JSON, and give that JSON typed columns."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
)

from billfold.functions.binding import let, struct_of
from billfold.functions.markup import flatten_html_tables
from billfold.functions.printed import (
    extract_address,
    extract_labeled_lines,
    extract_labeled_value,
    parse_line_items,
    insert_cell_delimiters,
)
from billfold.functions.text import clean_lines, has_lines, has_text
from billfold.functions.values import (
    MONEY,
    iso_date,
    local_amount,
    parse_date,
    printed_amount,
)
from billfold.operators.invoices import INVOICE_SCHEMA
from billfold.operators.replies import RESULT_COLUMN, with_result
from billfold.operators.schemas import declared_field_columns
from billfold.sources.endpoints import NO_REPLY, RECORDED_COLUMN, ChatProtocol, Service

EMPTY_TEXT = "empty text"
NO_FIELDS = "no fields"
UNUSABLE_RESULT = "unusable result"

# How each kind of labeled value is read, and the type that it gets.
VALUE_PARSERS = {
    "text": (lambda text: text, StringType()),
    "date": (iso_date, DateType()),
    "amount": (printed_amount, MONEY),
}


@dataclass(frozen=True)
class LabelRule:
    """The labels that a field is printed under, and its kind among ``VALUE_KINDS``."""

    labels: Sequence[str]
    kind: str = "text"

    def __post_init__(self) -> None:
        if (
            isinstance(self.labels, str)
            or not self.labels
            or self.kind not in VALUE_PARSERS
        ):
            raise ValueError(
                f"a rule needs a list of labels and a kind among {', '.join(VALUE_PARSERS)}"
            )

    @property
    def data_type(self) -> DataType:
        """The type of the field."""
        return VALUE_PARSERS[self.kind][1]

    def read(self, cleaned: Column) -> Column:
        """The field's value in a cleaned text; null if it is absent or unfit."""
        return let(
            extract_labeled_value(cleaned, self.labels), VALUE_PARSERS[self.kind][0]
        )


HEADER_RULES = {
    "invoice_number": LabelRule(["Invoice Number", "Invoice No"]),
    "invoice_date": LabelRule(["Invoice Date"], "date"),
    "due_date": LabelRule(["Due Date"], "date"),
    "purchase_order": LabelRule(["PO Number"]),
    "seller_name": LabelRule(["Seller"]),
    "buyer_name": LabelRule(["Bill To"]),
    "currency": LabelRule(["Currency"]),
    "total": LabelRule(["Total"], "amount"),
}

# An e-mail address is tried only where a word or the previous match ends, which finds the same addresses as
# trying everywhere without taking quadratic time on a very long word.
CONTACT_PATTERNS = {
    "emails": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+[.][A-Za-z]{2,}",
    "ip_addresses": r"(?<![A-Za-z0-9_])[0-9]{1,3}(?:[.][0-9]{1,3}){3}(?![A-Za-z0-9_])",
}

# Common English and German labels for the parts of a whole invoice.
INVOICE_LABEL_ALIASES = {
    "invoiceNumber": ["Invoice Number", "Invoice No", "Beleg-Nr."],
    "invoiceDate": ["Invoice Date", "Issued", "Datum"],
    "purchaseOrderNumber": ["PO Number", "Your order", "Bestellung"],
    "salesOrderNumber": ["Sales Order", "Our order", "Auftrag"],
    "terms": ["Terms", "Zahlungsziel"],
    "dueDate": ["Due Date", "Pay by", "Fällig am"],
    "seller": ["Seller", "Lieferant"],
    "buyer": ["Bill To", "Sold to", "Kunde"],
    "shipTo": ["Ship To", "Deliver to", "Lieferort"],
    "attention": ["Attention", "Contact", "Zu Händen"],
    "subtotal": ["Subtotal", "Goods total", "Netto"],
    "tax": ["Tax", "VAT", "Steuer"],
    "shipping": ["Shipping", "Freight", "Versand"],
    "total": ["Total", "Grand total", "Gesamt"],
    "amountDue": ["Amount Due", "Balance", "Offen"],
    "currency": ["Currency", "Währung"],
}


class Extractor(ABC):
    """A way to read fields from text. A row that fails gets an error message and stops nothing."""

    # The shape of the JSON results; None if it has to be inferred from them.
    result_schema: StructType | None = None
    # Whether texts are sent to a service, which makes a lost micro-batch costly.
    calls_model: bool = False

    @abstractmethod
    def extract(self, texts: DataFrame) -> DataFrame:
        """Add ``info``, a struct of a JSON ``result`` and an ``error_message``, to rows that have a ``text``."""


@dataclass(frozen=True)
class LabelExtractor(Extractor):
    """Takes each field from the first line that starts with one of its labels."""

    rules: Mapping[str, LabelRule] = field(default_factory=HEADER_RULES.copy)

    @property
    def result_schema(self) -> StructType:
        return StructType(
            [StructField(name, rule.data_type) for name, rule in self.rules.items()]
        )

    def fields(self, text: Column) -> Column:
        """The typed fields of a text, as a struct."""

        def read(lines: Column) -> Column:
            return struct_of(
                **{name: rule.read(lines) for name, rule in self.rules.items()}
            )

        return let(
            extract_labeled_lines(
                text, chain.from_iterable(rule.labels for rule in self.rules.values())
            ),
            read,
        )

    def extract(self, texts: DataFrame) -> DataFrame:
        return _apply_rules(texts, self.fields)


@dataclass(frozen=True)
class RegexExtractor(Extractor):
    """Takes every match of each field's regular expression, in text order."""

    patterns: Mapping[str, str] = field(default_factory=CONTACT_PATTERNS.copy)

    @property
    def result_schema(self) -> StructType:
        return StructType(
            [StructField(name, ArrayType(StringType())) for name in self.patterns]
        )

    def fields(self, text: Column) -> Column:
        """A struct with an array of matches for each field; null if nothing matches at all."""
        matches = [
            regexp_extract_all(text, lit(regex), 0).alias(name)
            for name, regex in self.patterns.items()
        ]
        return let(
            struct(*matches),
            lambda found: when(
                sum(array_size(found[name]) for name in self.patterns) > 0, found
            ),
        )

    def extract(self, texts: DataFrame) -> DataFrame:
        return _apply_rules(texts, self.fields)


@dataclass(frozen=True)
class InvoiceRuleExtractor(Extractor):
    """Reads a whole printed invoice, line items included, into the JSON that a language model would return."""

    wordings: Mapping[str, Sequence[str]] = field(
        default_factory=INVOICE_LABEL_ALIASES.copy
    )
    result_schema = INVOICE_SCHEMA

    def fields(self, text: Column) -> Column:
        """The invoice in a text, as a struct; null if it has no number, total or line.

        Items may be printed rows, with or without borders, or rows of HTML tables as the layout model gives them.
        """

        def read(cleaned: Column) -> Column:
            labeled = extract_labeled_lines(
                cleaned, chain.from_iterable(self.wordings.values())
            )
            return let(labeled, partial(self._invoice, cleaned))

        return let(insert_cell_delimiters(clean_lines(flatten_html_tables(text))), read)

    def extract(self, texts: DataFrame) -> DataFrame:
        return _apply_rules(texts, self.fields)

    def _invoice(self, cleaned: Column, labeled: Column) -> Column:
        def text(name: str) -> Column:
            return extract_labeled_value(labeled, self.wordings[name])

        def date(name: str) -> Column:
            return let(
                text(name), lambda value: parse_date(value, "MM/dd/yyyy", "dd.MM.yyyy")
            )

        def amount(name: str) -> Column:
            return let(text(name), local_amount)

        def party(name: str, **more: Column) -> Column:
            return struct_of(
                name=text(name),
                **more,
                address=extract_address(cleaned, self.wordings[name]),
            )

        def if_any(found: Column) -> Column:
            has_header = (
                found["invoice"]["invoiceNumber"].isNotNull()
                | found["totals"]["total"].isNotNull()
            )
            return when(has_header | (array_size(found["lineItems"]) > 0), found)

        invoice = struct_of(
            invoice=struct_of(
                **{
                    name: text(name)
                    for name in (
                        "invoiceNumber",
                        "purchaseOrderNumber",
                        "salesOrderNumber",
                        "terms",
                    )
                },
                **{name: date(name) for name in ("invoiceDate", "dueDate")},
                amountDue=struct_of(
                    currency=text("currency"), value=amount("amountDue")
                ),
            ),
            seller=party("seller"),
            buyer=party("buyer"),
            shipTo=party("shipTo", attention=text("attention")),
            lineItems=parse_line_items(cleaned, local_amount),
            totals=struct_of(
                **{
                    name: amount(name)
                    for name in ("subtotal", "tax", "shipping", "total")
                },
                currency=text("currency"),
            ),
        )
        return let(invoice, if_any)


@dataclass(frozen=True)
class LanguageModelExtractor(Extractor):
    """Asks a chat-completions service about each whole text. Blank texts are not sent.

    Without a ``result_schema`` the columns are inferred from the answers. With one and no ``prompt``, the model is
    told to fill in that schema.
    """

    service: Service
    model: str = "default"
    prompt: str | None = None
    result_schema: StructType | None = field(default_factory=lambda: INVOICE_SCHEMA)

    @property
    def calls_model(self) -> bool:
        return self.service.calls_model

    def ask(self, texts: DataFrame) -> DataFrame:
        """Add the service's ``answer`` to each text, null if there is none, and its ``origin``."""
        text = when(has_text(col("text")), col("text"))
        answer = self.service.call(
            ChatProtocol(self.model, self.prompt or self._schema_prompt()), text
        )
        asked = self.service.prepared(texts).withColumns(
            {"answer": answer, "origin": self.service.origin()}
        )
        return asked.drop(RECORDED_COLUMN)

    def extract(self, texts: DataFrame) -> DataFrame:
        answer = col("answer").dropFields("request_id")
        info = (
            when(~has_text(col("text")), _error_result(EMPTY_TEXT))
            .when(
                coalesce(answer["result"], answer["error_message"]).isNull(),
                _error_result(NO_REPLY),
            )
            .otherwise(answer)
        )
        return self.ask(texts).withColumn("info", info).drop("answer")

    def _schema_prompt(self) -> str | None:
        if self.result_schema is None:
            return None
        return (
            "Extract the invoice from the user's text. Answer with one JSON object of this shape, with dates "
            f"as yyyy-MM-dd and null for anything that the text does not state: {self.result_schema.simpleString()}"
        )


def apply_result_schema(
    extracted: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """The typing stage: the ``keep`` columns, one column per declared field, and the row's error if any."""
    fields = declared_field_columns(schema, taken=[*keep, "error_message"])
    error = coalesce(
        "info.error_message", when(col(RESULT_COLUMN).isNull(), UNUSABLE_RESULT)
    )
    return with_result(extracted).select(*keep, *fields, error.alias("error_message"))


def _apply_rules(texts: DataFrame, fields: Callable[[Column], Column]) -> DataFrame:
    def outcome(result: Column) -> Column:
        success = struct_of(result=result, error_message=lit(None).cast("string"))
        return when(result != "{}", success).otherwise(_error_result(NO_FIELDS))

    text = col("text")
    info = let(to_json(fields(text), {"ignoreNullFields": "true"}), outcome)
    return texts.withColumn(
        "info", when(has_lines(text), info).otherwise(_error_result(EMPTY_TEXT))
    )


def _error_result(message: str) -> Column:
    return struct_of(result=lit(None).cast("string"), error_message=lit(message))
