"""Parse JSON objects whose schema is not known in advance.

``from_json`` can parse any object into a map of strings, but ``"5"`` and ``5`` become
indistinguishable and decimals round-trip through a double. The VARIANT type rejects duplicate
keys and rewrites ``0.0`` as ``0``. To preserve types and precision, type markers are added before
parsing: every JSON string is prefixed with a space, and every number becomes a string prefixed
with ``#``. In this module, a *member* is a value in the resulting map: a marked string or number,
the marked JSON text of any other value, or null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    substr,
    to_json,
    transform,
    when,
)

_STRING_MARKER = " "
_NUMBER_MARKER = "#"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_BODY = f'({_STRING_CONTENT}"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Each match is anchored to the end of the previous one, so none starts inside a string. Matching
# stops at a malformed number, which is left for the parser to reject.
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}")*+)({_NUMBER})(?=\s*+[,\]}}])'
)


def _add_type_markers(text: Column) -> Column:
    # Without escapes it is safe to mark every quote: whitespace after a closing quote is ignored.
    all_quotes_marked = replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))
    opening_quotes_marked = regexp_replace(
        text, f'"{_STRING_BODY}', f'"{_STRING_MARKER}$1'
    )
    marked = when(text.contains("\\"), opening_quotes_marked).otherwise(
        all_quotes_marked
    )
    return regexp_replace(marked, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def _remove_type_markers(text: Column) -> Column:
    marked_value_pattern = (
        f'"{_NUMBER_MARKER}([^"]*+)"|("){_STRING_MARKER}?{_STRING_BODY}'
    )
    unmarked = regexp_replace(text, marked_value_pattern, "$1$2$3")
    return when(text.contains('"'), unmarked).otherwise(text)


def parse_object(text: Column) -> Column:
    """Parse text into a map of members, or return null unless it is exactly one JSON object."""
    # from_json ignores anything after the first value. Wrapping the input in an array with a
    # sentinel makes trailing text an error. The sentinel is unmarked, so input cannot spoof it.
    wrapped = concat(lit("["), _add_type_markers(text), lit(',{"end":1}]'))
    values = from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_single_object(parsed: Column) -> Column:
        return when(get(parsed, 1)["end"].isNotNull(), get(parsed, 0))

    # Bind the result to a lambda variable via a one-element array so the JSON is parsed only once.
    return transform(array(values), extract_single_object)[0]


def get_member(members: Column, key: str) -> Column:
    """Return the member for a key, or null if it is missing or JSON null."""
    return members[_STRING_MARKER + key]


def _strip_marker(marked: Column) -> Column:
    return substr(marked, lit(len(_STRING_MARKER) + 1))


def string_value(value: Column) -> Column:
    """Return the decoded content of a string member, or null for other types."""
    return when(value.startswith(_STRING_MARKER), _strip_marker(value))


def number_text(value: Column) -> Column:
    """Return the original literal of a numeric member, or null for other types."""
    return when(value.startswith(_NUMBER_MARKER), _strip_marker(value))


def number_value(value: Column) -> Column:
    """Return a numeric member as a double, or null for other types."""
    return number_text(value).cast("double")


def is_object(value: Column) -> Column:
    """Return whether a member is a nested JSON object."""
    return value.startswith("{")


def object_value(value: Column) -> Column:
    """Parse a nested object into a map of members, or return null for other types."""
    return from_json(when(is_object(value), value), "map<string,string>")


def text_value(value: Column) -> Column:
    """Return a string member's content, or the compact JSON text of any other member."""
    return coalesce(
        string_value(value), number_text(value), _remove_type_markers(value)
    )


def sorted_keys(members: Column) -> Column:
    """Return an object's distinct keys in ascending order."""
    return sort_array(array_distinct(transform(map_keys(members), _strip_marker)))


def to_json_text(members: Column, key_filter: Callable[[Column], Column]) -> Column:
    """Serialize an object to JSON, including only the keys that satisfy ``key_filter``."""

    def quote_string(text: Column) -> Column:
        return regexp_extract(to_json(array(text)), r"(?s)\A\[(.*)\]\z", 1)

    def serialize_entry(entry: Column) -> Column:
        value = entry["value"]
        quoted_string = when(value.startswith(_STRING_MARKER), quote_string(value))
        serialized_value = coalesce(
            quoted_string, number_text(value), value, lit("null")
        )
        return concat_ws(":", quote_string(entry["key"]), serialized_value)

    filtered_entries = F.filter(
        map_entries(members), lambda entry: key_filter(_strip_marker(entry["key"]))
    )
    body = array_join(transform(filtered_entries, serialize_entry), ",")
    return _remove_type_markers(concat(lit("{"), body, lit("}")))
