"""Strict extraction of top-level scalars from JSON strings, using only built-in functions.

Spark's JSON functions are too permissive for ids. They ignore trailing content after the first value, normalize
numbers (``1.50`` becomes ``1.5``) and return nested objects as strings. These expressions handle those cases
while still parsing nearly every row only once.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input is parsed inside a wrapper object. Its keys are randomized per run so a payload cannot spoof or escape it.
_ITEMS, _END_MARK = (f"m{secrets.token_hex(6)}" for _ in range(2))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

# Assumes well-formed JSON. Captures everything up to the next scalar member value (group 1), then the value itself,
# either as the contents of a string (group 2) or as an unquoted literal (group 3).
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_SCALAR_PATTERN = rf'\G((?:[^":]++|"{_STRING_BODY_PATTERN}"|:(?=\s*+[\[{{n]))*+:\s*+)(?:"({_STRING_BODY_PATTERN})"|([^\s,}}]++))'


def parse(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a JSON string into the struct that ``members`` expects.

    The input is wrapped in an array and followed by a sentinel, which is the second element only if there is no
    trailing content.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',{{"{_END_MARK}":""}}]}}')
    )
    fields_ddl = ", ".join(f"`{name}` string" for name in (*field_names, _END_MARK))
    return F.from_json(
        wrapped,
        f"{_ITEMS} array<struct<{fields_ddl}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def members(parsed: Column) -> Column:
    """Return the requested members as Spark parsed them, or null unless the input is exactly one valid object."""
    items = parsed[_ITEMS]
    return F.when(
        parsed["fault"].isNull() & F.get(items, 1)[_END_MARK].isNotNull(),
        F.get(items, 0),
    )


def as_scalar(member: Column, text: Column, field_name: str) -> Column:
    """Return a field of ``members`` as text: strings unescaped, numbers and booleans verbatim, otherwise null."""
    may_be_nested = F.substring(member, 1, 1).isin("{", "[")
    may_be_normalized = member.isin("0", '"Infinity"', '"-Infinity"') | (
        member.contains(".") & member.rlike(_NUMBER_PATTERN)
    )
    return F.when(
        may_be_nested | may_be_normalized, _extract_raw_scalar(text, field_name)
    ).otherwise(member)


def as_number(member: Column) -> Column:
    """Cast a field of ``members`` to double. Return null unless it is a finite JSON number, quoted or unquoted."""
    number = member.try_cast("double")
    return F.when(
        (F.abs(number) < float("inf")) & member.rlike(_NUMBER_PATTERN), number
    )


def _extract_raw_scalar(text: Column, field_name: str) -> Column:
    """Reparse with every scalar quoted and prefixed with ``=`` to distinguish scalars from nested values."""
    tagged = F.get_json_object(
        F.regexp_replace(text, _NEXT_SCALAR_PATTERN, '$1"=$2$3"'), f"$.{field_name}"
    )
    return F.when(tagged.startswith("="), F.substr(tagged, F.lit(2)))
