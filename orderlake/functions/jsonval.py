"""Column helpers over ``VariantType`` values parsed from order JSON.

Order documents are schemaless: every key is optional and ids or amounts may
be JSON numbers or strings. Fields are read by fallback chains of "the first
truthy value", where a value is falsy if absent, null, false, numeric zero,
an empty string, an empty array or an empty object (the string ``"0"`` is
truthy). All of this stays in JVM expressions over Variant; the chains
themselves are built in ``orderlake.operators.normalize``. They are SQL text,
which Spark reads at once, where columns would take thousands of calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text that is one falsy JSON value.
_FALSY = r'^[ \t\r\n]*(null|false|""|\[[ \t\r\n]*\]|\{[ \t\r\n]*\}|-?0(\.0+)?([eE][-+]?[0-9]+)?)[ \t\r\n]*$'
_END = "~~end"


def parse(text: Column) -> Column:
    """``text`` as a Variant; NULL unless it is exactly one JSON value, with
    nothing behind it and no NaN or Infinity.

    Spark's parser stops after the first value. Here the text stands in an array
    before an end mark, which only comes second if the text is one value.
    """
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), "$", "array<variant>")
    whole = lambda a: F.when((F.size(a) == 2) & (F.try_variant_get(F.get(a, 1), "$", "string") == _END), F.get(a, 0))
    return F.get(F.transform(F.array(both), whole), 0)  # a function of one element, so that the text is parsed once


def is_falsy(text: Column) -> Column:
    """True when the JSON ``text`` is a falsy value."""
    return text.rlike(_FALSY)


def quoted(text: str) -> str:
    """``text`` as an SQL literal; regular expressions stay as they are."""
    return f"r'{text}'"


def get(v: str, path: str, kind: str = "variant") -> str:
    """SQL for the value at ``path`` of the Variant ``v``, such as
    ``buyer.address``; NULL when absent or not readable as ``kind``. JSON null is a
    Variant null."""
    return f"try_variant_get({v}, '$.{path}', '{kind}')"


def is_object(v: str, path: str = "") -> str:
    """SQL that is true when the value at ``path`` is a JSON object (empty included)."""
    return f"(try_variant_get({v}, '${path and '.' + path}', 'struct<__probe__:int>') IS NOT NULL)"


def translate(code: str, mapping: dict[str, str]) -> str:
    """SQL from a code to its label; unknown codes pass through."""
    pairs = ", ".join(quoted(x) for pair in mapping.items() for x in pair)
    return f"coalesce(try_element_at(map({pairs}), {code}), {code})"
