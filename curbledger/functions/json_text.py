"""Parse JSON text while preserving the original formatting of numbers.

Spark's JSON reader reformats fractional numbers, so ``12345678.9`` becomes ``1.23456789E7``.
Cleaning reads several members as strings, where this would change the value. Such numbers are
therefore *escaped* as marker-prefixed strings before parsing and unescaped afterwards.
"""

from collections.abc import Sequence

# A Unicode noncharacter: reserved for internal use, so it does not occur in the feeds.
NUMBER_MARKER = "\ufdd0"

# Matches the end of a member's name and its colon, followed by a number that Spark would reformat.
FRACTIONAL_MEMBER_PATTERN = (
    r'("(?<=\w")\s*:\s*)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)(?=\s*[,}])"
)


def escape_numbers(json: str) -> str:
    """Escape fractional member values in JSON text as marker-prefixed strings."""
    return f"""regexp_replace({json}, r'{FRACTIONAL_MEMBER_PATTERN}', '$1"{NUMBER_MARKER}$2"')"""


def unescape_json(json: str) -> str:
    """Restore the original number literals in escaped JSON text."""
    return f"""regexp_replace({json}, '"{NUMBER_MARKER}([^"]*)"', '$1')"""


def unescape_value(text: str) -> str:
    """Strip the number marker from a single value read from escaped JSON."""
    return f"trim(LEADING '{NUMBER_MARKER}' FROM {text})"


def _is_single_json_value(json: str) -> str:
    """Check for exactly one JSON value, since Spark's parsers ignore trailing content."""
    return f"json_array_length(concat('[', {json}, ']')) = 1"


def parse_escaped_struct(json: str, fields_ddl: str) -> str:
    """Parse JSON into a struct with numbers escaped; null unless it is exactly one complete object."""
    wrapped = f"""concat('{{"value":', {escape_numbers(json)}, '}}')"""
    parsed = f"from_json({wrapped}, 'value STRUCT<{fields_ddl}>', map('allowSingleQuotes', 'false'))"
    return f"IF({_is_single_json_value(json)}, {parsed}.value, NULL)"


def parse_variant(json: str) -> str:
    """Parse JSON into a variant; null unless the text is exactly one complete JSON value."""
    return f"IF({_is_single_json_value(json)}, try_parse_json({json}), NULL)"


def extract_member_columns(
    json: str, names: Sequence[str], pinned: bool = False
) -> str:
    """Return a generator expression with a string column ``_<name>`` per named top-level member.

    Malformed JSON yields nulls. The text is parsed once, and downstream filters cannot trigger a
    reparse. If ``pinned`` is true, numbers are escaped, so read the columns with ``unpin_member``.
    """
    is_parseable = f"""contains({json}, '"') AND {_is_single_json_value(json)}"""
    parseable_json = (
        f"IF({is_parseable}, {escape_numbers(json) if pinned else json}, NULL)"
    )
    quoted_names = ", ".join(f"'{name}'" for name in names)
    return f"json_tuple({parseable_json}, {quoted_names}) AS ({', '.join(f'_{name}' for name in names)})"


def unpin_member(name: str) -> str:
    """Restore the original number literals in the escaped member column ``_<name>``."""
    return f"IF(instr(_{name}, '{NUMBER_MARKER}') > 1, {unescape_json(f'_{name}')}, {unescape_value(f'_{name}')})"


def members(json: str) -> str:
    """Parse a JSON object into a case-sensitive map of strings; null if it is not an object."""
    return f"from_json({json}, 'MAP<STRING, STRING>')"


def extract_member_json(compact_json: str, member_map: str, name: str) -> str:
    """Extract a member as JSON text: SQL null if absent, the string ``null`` if it is JSON null.

    ``member_map`` is ``members(compact_json)``. That map drops the quotes around strings, so
    in the rare case that the member may be a string, it is reparsed to preserve its type.
    """
    typed_json = f"to_json(try_variant_get(try_parse_json({compact_json}), '$.{name}'))"
    return f"""CASE
        WHEN contains({compact_json}, '"{name}":"') THEN {typed_json}
        WHEN map_contains_key({member_map}, '{name}') THEN coalesce({member_map}['{name}'], 'null')
    END"""
