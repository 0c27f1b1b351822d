"""Text rules for dates and for amounts shown on list pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# ISO 8601 date-time carrying an offset or Z: read as that instant.
_ISO_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
# Date with optional wall time, dashes or slashes: read as UTC.
_PLAIN = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def parse_timestamp(s: Column) -> Column:
    """Order date text to a timestamp; NULL for anything not in the accepted
    forms (empty text, epoch digits, free text). Needs a UTC session zone."""
    t = F.trim(s)
    return (
        F.when(t.rlike(_ISO_WITH_ZONE), t.try_cast(T.TimestampType()))
        .when(t.rlike(_PLAIN), F.translate(t, "/", "-").try_cast(T.TimestampType()))
    )


# Full-width digits and comma fold to ASCII in shop display amounts.
_FULL_WIDTH = "０１２３４５６７８９，"
_ASCII = "0123456789,"
_DISPLAY_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def display_amount(s: Column) -> Column:
    """``¥3,300``, ``3,300円``, ``￥ 3,300`` or ``３，３００円`` to DECIMAL(10,2);
    NULL when the rest is not a decimal number or does not fit."""
    folded = F.translate(s, _FULL_WIDTH, _ASCII)
    bare = F.regexp_replace(folded, "[¥￥円, 　]", "")
    dec = F.when(bare.rlike(_DISPLAY_NUMBER), bare.try_cast(T.DecimalType(38, 6)))
    return F.when(F.abs(F.round(dec, 2)) < F.lit(100000000), F.round(dec, 2).cast(MONEY))


def strip_spaces(s: Column) -> Column:
    """Trim ASCII and ideographic (U+3000) spaces at both ends."""
    return F.regexp_replace(s, "^[ 　]+|[ 　]+$", "")


#: Unicode white space (ideographic space included) at both ends.
WHITE_ENDS = r"(?U)^\s+|\s+$"


def strip_white(s: Column) -> Column:
    return F.regexp_replace(s, WHITE_ENDS, "")
