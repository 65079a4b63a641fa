"""Parsing and formatting of the dates, amounts and quantities printed on invoices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    unix_seconds,
    when,
)
from pyspark.sql.types import DecimalType

from billfold.functions.binding import let
from billfold.functions.text import matches_entirely

MONEY = DecimalType(18, 2)

# Regex matching a currency symbol or code.
CURRENCY = "(?:[$€£¥]|[A-Z]{3})"

# Supported date formats other than yyyy-MM-dd, each mapped to a regex and a replacement that yields yyyy-MM-dd.
DATE_FORMATS = {
    "MM/dd/yyyy": (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2"),
    "dd/MM/yyyy": (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1"),
    "dd.MM.yyyy": (r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", "$3-$2-$1"),
}


def iso_date(text: Column) -> Column:
    """Parse a date strictly as yyyy-MM-dd. Returns null if the text is not a valid date."""
    return when(
        matches_entirely(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        text.try_cast("date"),
    )


def parse_date(text: Column, *formats: str) -> Column:
    """Parse a date strictly as yyyy-MM-dd or one of the given ``DATE_FORMATS``. Returns null if it is invalid."""
    for date_format in formats:
        pattern, replacement = DATE_FORMATS[date_format]
        text = regexp_replace(text, rf"\A{pattern}\z", replacement)
    return iso_date(text)


def format_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(date.cast("string"), "-", 2)


def format_utc_month(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM in UTC, regardless of the session time zone."""
    return format_month(
        date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
    )


def parse_quantity(text: Column) -> Column:
    """Parse an integer of up to 18 digits."""
    return when(matches_entirely(text, "-?[0-9]{1,18}"), text.try_cast("bigint"))


def printed_amount(text: Column) -> Column:
    """Parse an amount with at most two decimal places, ignoring commas."""
    digits = strip_thousands_separators(text)
    return when(
        matches_entirely(digits, r"-?[0-9]{1,16}(\.[0-9]{1,2})?"),
        digits.try_cast(MONEY),
    )


def decorated_amount(text: Column) -> Column:
    """Parse an amount such as ``$1,250.00`` or ``99.5 net``, rounding to cents with ties away from zero.

    Commas are only accepted as thousands separators, so ``1.250,00`` returns null rather than a wrong value.
    """
    number_pattern = r"-?(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?"
    number_text = regexp_extract(
        text, rf"\A[ $A-Za-z]*+({number_pattern})[ $A-Za-z]*+\z", 1
    )
    return strip_thousands_separators(number_text).try_cast(MONEY)


def local_amount(text: Column) -> Column:
    """Parse an amount with a decimal point or comma and optional currency, such as ``$1,250.00`` or ``1.234,50 €``.

    Returns null for ambiguous input: the dot in ``1.234`` could be a thousands separator or a decimal point.
    """

    def parse_number(number_text: Column) -> Column:
        def normalize(thousands_sep: str, decimal_sep: str) -> Column:
            grouped = f"[0-9]{{1,3}}(?:[{thousands_sep}][0-9]{{3}})"
            integer = f"[0-9]++|{grouped}{{2,}}+"
            decimal = f"(?:{grouped}++|[0-9]++)[{decimal_sep}][0-9]{{1,2}}"
            is_match = matches_entirely(number_text, f"-?(?:{integer}|{decimal})")
            return when(
                is_match, translate(number_text, decimal_sep + thousands_sep, ".")
            )

        return coalesce(normalize(",", "."), normalize(".", ",")).try_cast(MONEY)

    return let(
        regexp_replace(text, rf"\A(-?){CURRENCY} ?| ?{CURRENCY}\z", "$1"), parse_number
    )


def strip_thousands_separators(text: Column) -> Column:
    """Remove thousands separators (commas) from the text."""
    return replace(text, lit(","))
