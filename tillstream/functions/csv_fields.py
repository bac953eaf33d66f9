"""Strict parsing of CSV fields.

Spark's CSV reader and casts accept unclosed quotes, decimal commas and whitespace around numbers.
Such lines come from corrupt exports, so these expressions return null instead of guessing a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

# An RFC 4180 field, with one capture group for quoted and one for unquoted content. The quantifiers are
# possessive so that long fields need no backtracking stack.
_FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

_PATTERN_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}
# Other tools also write scientific notation, fractional seconds, and integers with a trailing ".0".
_LENIENT_PATTERN_BY_TYPE = {
    **dict.fromkeys(("int", "bigint"), INTEGER_PATTERN + r"(?:\.0++)?"),
    "double": SCIENTIFIC_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN.replace(" ", "[ T]") + r"(?:\.[0-9]{1,6})?",
}


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into unquoted fields.

    The result has ``num_fields`` elements only if the line has exactly that many fields, all well-formed.
    """
    # A single match prefixes each field with a newline. A non-matching line is unchanged, so it yields no fields.
    line_pattern = r"\A" + ",".join([_FIELD_PATTERN] * num_fields) + r"\z"
    replacement = "".join(
        f"\n${2 * position + 1}${2 * position + 2}" for position in range(num_fields)
    )
    unquoted = replace(
        regexp_replace(line, line_pattern, replacement), lit('""'), lit('"')
    )
    return (
        when(line.contains("\n"), array())
        .when(line.contains('"'), F.slice(split(unquoted, "\n"), 2, num_fields))
        .otherwise(split(line, ","))
    )


def split_all_fields(line: Column) -> Column:
    """Split a line into any number of unquoted fields. Return an empty array if any field is malformed."""
    terminated_line = concat(line, lit(","))

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = transform(
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )
    is_well_formed = terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+\z")
    return (
        when(~line.contains('"'), split(line, ","))
        .when(is_well_formed, fields)
        .otherwise(array())
    )


def parse_as(text: Column, type_name: str, loose: bool = False) -> Column:
    """Parse ``text`` as ``type_name``, returning null if invalid. ``loose`` accepts additional unambiguous formats."""
    if type_name == "string":
        return text
    if type_name not in _PATTERN_BY_TYPE:
        raise ValueError(
            f"no CSV spelling is known for {type_name}; use string or one of {sorted(_PATTERN_BY_TYPE)}"
        )
    pattern = (_LENIENT_PATTERN_BY_TYPE if loose else _PATTERN_BY_TYPE)[type_name]
    normalized = (
        substring_index(text, ".", 1)
        if loose and type_name in ("int", "bigint")
        else text
    )
    return when(text.rlike(rf"\A{pattern}\z"), normalized.try_cast(type_name))
