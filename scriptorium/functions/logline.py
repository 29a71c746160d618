"""Column expressions for raw request-log lines ``base_url,endpoint,method,size``.

There is no quoting and no fixed field count: a line is cut at every comma
after its trailing empty fields are removed, the first field is the base URL
and the last one the size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid size: optional sign, ASCII digits, then an upper-case binary unit.
SIZE_PATTERN = r"\A([+-]?[0-9]+)(B|KB|MB)\z"

# A last field that is valid for sure: its bytes fit 64 bits in every unit.
PLAIN_SIZE_END = r"(?:\A|,)[+-]?[0-9]{1,12}(?:B|KB|MB),*\z"

# Bytes per unit.
UNIT_BYTES = {"B": 1, "KB": 1024, "MB": 1048576}


def trimmed_line(line: Column) -> Column:
    """The line with its trailing empty fields (trailing commas) removed."""
    return F.rtrim(line, F.lit(","))


def log_fields(line: Column) -> Column:
    """The comma-separated fields of a line; NULL when no field is left.

    A blank line or a line of only commas has no fields.
    """
    trimmed = trimmed_line(line)
    return F.when(trimmed != "", F.split(trimmed, ",", -1))


def first_field(fields: Column) -> Column:
    return F.element_at(fields, 1)


def last_field(fields: Column) -> Column:
    return F.element_at(fields, -1)


def size_to_bytes(size_text: Column) -> Column:
    """Bytes of a size such as ``231KB``; NULL unless the size is valid.

    The number is a whole number with an optional sign and the unit is
    ``B``, ``KB`` or ``MB`` in upper case (1, 1,024 or 1,048,576 bytes).
    Values that do not fit a signed 64-bit integer are NULL too.
    """
    multiplier = (
        F.when(size_text.endswith("KB"), F.lit(UNIT_BYTES["KB"]).cast("bigint"))
        .when(size_text.endswith("MB"), F.lit(UNIT_BYTES["MB"]).cast("bigint"))
        .otherwise(F.lit(UNIT_BYTES["B"]).cast("bigint"))
    )
    number = F.rtrim(size_text, F.lit("KMB"))
    value = F.try_multiply(number.try_cast("bigint"), multiplier)
    return F.when(size_text.rlike(SIZE_PATTERN), value)


def ends_in_plain_size(line: Column) -> Column:
    """True for lines whose size is valid for sure; false, never NULL, where only parsing tells."""
    return F.coalesce(line.rlike(PLAIN_SIZE_END), F.lit(False))
