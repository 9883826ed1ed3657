"""Strict CSV parsing.

Spark's CSV reader repairs stray quotes, trims numbers and accepts several date formats, so it
cannot report which lines the sender needs to fix. These expressions enforce a strict dialect: double quotes
either enclose a whole field or are escaped by doubling, backslashes are literal and nothing is trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, keeping matching linear and avoiding stack overflows on long lines.
QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED_BODY}"|[^",]*+)'
VALID_LINE_PATTERN = rf"\A{FIELD}(?:,{FIELD})*+\z"
FIELD_BODY = rf'"?+((?<="){QUOTED_BODY}|[^",]*+)"?+,'

INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Validation regex for each data type, narrowest type first.
TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "date": DATE_PATTERN,
}


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_BODY), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_field(field: Column, data_type: str) -> Column:
    """Parse the field as ``data_type``, returning null if it is empty or invalid for that type."""
    if data_type == "string":
        return F.when(field != "", field_text(field))
    value = field.try_cast(data_type)
    is_valid = field.rlike(TYPE_PATTERNS[data_type])
    if data_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)
