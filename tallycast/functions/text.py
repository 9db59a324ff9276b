"""String helpers for invoice numbers, log fields, and series and model names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WORLDWIDE = "all"

_QUOTED = r"\|((?:[^|]++|\|\|)*+)\|?"
_FIELD = rf",((?:{_QUOTED})?[^,]*)"

# Python treats the four ASCII separator characters as whitespace; Unicode does not.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def invoice_number(invoice: Column) -> Column:
    """Extract the digits of an invoice id, which an invoice shares with its credit notes. May be an empty string."""
    return F.regexp_replace(invoice, "[^0-9]+", "")


def requested_series(country: Column) -> Column:
    """The series a caller means: worldwide for ``all`` or ``all countries`` in any case."""
    return F.when(country.rlike(r"(?i)\Aall( countries)?\z"), WORLDWIDE).otherwise(
        country
    )


def normalize_series_name(country: str) -> str:
    """Lowercase a country name and replace each run of whitespace with an underscore."""
    return _WHITE_SPACE.sub("_", country.lower())


def model_name(prefix: str, series: Column, version: str) -> Column:
    """Build a model name such as ``sl-all-0_1``."""
    return F.concat_ws("-", F.lit(prefix), series, F.lit(version.replace(".", "_")))


def duration_label(seconds: Column) -> Column:
    """Format a duration as ``HHH:MM:SS``, rounded down to whole seconds."""
    secs = F.floor(seconds)
    return F.format_string(
        "%03d:%02d:%02d", F.floor(secs / 3600), F.floor(secs / 60) % 60, secs % 60
    )


def escape_field(text: Column) -> Column:
    """Escape commas and backslashes with a backslash."""
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(","), F.lit("\\,")
    )


def join_fields(*fields: Column) -> Column:
    """Concatenate numbers and escaped strings with commas. Nulls are encoded as a sentinel to prevent collisions."""
    return F.concat_ws(
        ",", *(F.coalesce(field.cast("string"), F.lit("\\N")) for field in fields)
    )


def split_fields(line: Column) -> Column:
    """Split a comma-delimited line, using the pipe as the quote character.

    A doubled pipe inside quotes is an escaped pipe, and an unclosed quote extends to the end of the line.
    Unlike ``from_csv``, this preserves the field count, which identifies a log line's format.
    """

    def unquote(field: Column) -> Column:
        content = F.replace(
            F.regexp_extract(field, rf"\A{_QUOTED}", 1), F.lit("||"), F.lit("|")
        )
        unquoted = F.concat(content, F.regexp_replace(field, rf"\A{_QUOTED}", ""))
        return F.when(field.startswith("|"), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains("|"), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
