"""Typed parsing of the raw log's text cells.

Every function returns a Column built from Spark built-ins, so the whole
cleaning step stays inside whole-stage code generation. Bad input never
raises (ANSI mode stays on); it yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date or date-time: date, then optionally a space or 'T' and
# HH:mm with optional :ss and fraction, then an optional 'Z' or offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)

# The shape of nearly every logged time: date, space or 'T', HH:mm:ss, optional
# fraction, no zone. It is cast directly; other shapes take the general path.
COMMON_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

# A decimal number with optional sign, fraction and exponent (no grouping commas).
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is read as UTC.

    The text is validated strictly first, then rewritten to a canonical
    ``yyyy-MM-ddTHH:mm:ss[.f]<zone>`` form so that the cast never depends on
    the session time zone. Anything else (``dd/MM/yyyy``, ``not-a-time``,
    impossible dates) gives NULL.
    """
    s = _col(c)
    date = F.regexp_extract(s, ISO_TIMESTAMP_PATTERN, 1)
    hm = F.regexp_extract(s, ISO_TIMESTAMP_PATTERN, 2)
    sec = F.regexp_extract(s, ISO_TIMESTAMP_PATTERN, 3)
    zone = F.regexp_extract(s, ISO_TIMESTAMP_PATTERN, 4)
    time = F.when(hm == "", F.lit("00:00:00")).otherwise(
        F.concat(hm, F.when(sec == "", F.lit(":00")).otherwise(sec))
    )
    offset = F.when(zone.isin("", "Z"), F.lit("Z")).otherwise(
        F.concat(
            F.substring(zone, 1, 3),
            F.lit(":"),
            F.coalesce(F.nullif(F.substring(F.regexp_replace(zone, ":", ""), 4, 2), F.lit("")), F.lit("00")),
        )
    )
    canonical = F.concat(date, F.lit("T"), time, offset)
    return F.when(s.rlike(COMMON_TIMESTAMP_PATTERN), F.concat(s, F.lit("Z")).try_cast("timestamp")).when(
        s.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    )


def _decimal(c: Column | str) -> Column:
    """Decimal text to a double, outer spaces ignored; NULL for any other text.

    The text is named only once here, since conditions on the result compute it
    as often as it is named, even where it comes out of a parsed JSON cell.
    """
    return F.regexp_extract(F.trim(_col(c)), DECIMAL_PATTERN, 0).try_cast("double")


def parse_price(c: Column | str) -> Column:
    """Price text to a double: outer spaces ignored, decimal with optional sign and exponent."""
    return _decimal(c)


def parse_stock(c: Column | str) -> Column:
    """Integer part of a numeric JSON value or numeric string; NULL beyond 32 bits."""
    return _decimal(c).try_cast("int")


def looks_like_object(c: Column | str) -> Column:
    """Cheap pre-check: a JSON object cell ends with '}' (trailing white space aside).

    Truncated cells fail it and are never handed to the JSON parser, whose
    error path is far slower than a successful parse.
    """
    return F.rtrim(_col(c), F.lit(" \t\r\n")).endswith("}")


def json_object(c: Column | str) -> Column:
    """All top-level keys of a JSON object cell with their texts; NULL for any other cell.

    The cell is read as the only element of an array, so text after the object
    makes it malformed. Repeated keys keep their order, and a lookup by key
    finds the first. Escapes are decoded, a non-string value is its JSON text.
    """
    cell = _col(c)
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    array = F.from_json(F.concat(F.lit("["), cell, F.lit("]")), "array<map<string,string>>", options)
    # The parsed array is named only once here, so that no cell is parsed twice.
    single = F.filter(F.array(F.when(looks_like_object(cell), array)), lambda objects: F.size(objects) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))


def json_field(c: Column | str, key: str) -> Column:
    """One key of :func:`json_object`; a missing key and a JSON null give NULL."""
    return json_object(c).getItem(key)
