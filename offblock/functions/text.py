"""Parse numbers and dates from dirty export text. Unparseable input yields null.

The parsers take a column name or a SQL expression. They are applied to dozens of columns
per job, and one SQL string is much cheaper to send to the JVM than a tree of Column calls.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

# Unicode whitespace, as literal characters and as a regex matching zero or more of them.
_SPACE_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"

_DIGITS = rf"{WHITESPACE_PATTERN}([+-]?\d{{1,9}})(?:\.0+)?{WHITESPACE_PATTERN}"
_INTEGER_PATTERN = rf"\A{_DIGITS}\z"
_DECIMAL_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}([+-]?\d++(?:\.\d++)?){WHITESPACE_PATTERN}\z"
)
_US_DATE_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}(\d\d?)/(\d\d?)/(?!0000)(\d{{4}}){WHITESPACE_PATTERN}\z"
)
_CANONICAL_US_DATE_PATTERN = r"\A\d\d/\d\d/[1-9]\d\d\d\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"


def _extract_and_cast(text: str, pattern: str, sql_type: str) -> Column:
    return expr(f"try_cast(regexp_extract({text}, r'{pattern}', 1) AS {sql_type})")


def stripped(text: str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    # Fast path: nearly all values start and end with a visible ASCII character and need no trim.
    last_char = f"substring({text}, -1, 1)"
    is_trimmed = (
        f"least({text}, {last_char}) >= '!' AND greatest({text}, {last_char}) < '~'"
    )
    return expr(
        f"if({is_trimmed}, {text}, nullif(btrim({text}, '{_SPACE_CHARACTERS}'), ''))"
    )


def whole_number(text: str) -> Column:
    """Parse a signed integer of up to nine digits: ``0493``, ``+7`` or ``12.0``, not ``12.5``."""
    return _extract_and_cast(text, _INTEGER_PATTERN, "BIGINT")


def parse_colon_separated_int(text: str, position: int) -> Column:
    """Parse the colon-separated field at the zero-based ``position`` as a :func:`whole_number`."""
    return _extract_and_cast(
        text, rf"\A{'[^:]*+:' * position}{_DIGITS}(?::|\z)", "BIGINT"
    )


def decimal_number(text: str) -> Column:
    """Parse a signed number with an optional fraction. Exponents and ``NaN`` yield null."""
    return _extract_and_cast(text, _DECIMAL_PATTERN, "DOUBLE")


def is_whole_number(text: str) -> Column:
    """Return whether :func:`whole_number` can parse the text."""
    return expr(f"{text} RLIKE r'{_INTEGER_PATTERN}'")


def is_decimal_number(text: str) -> Column:
    """Return whether :func:`decimal_number` can parse the text."""
    return expr(f"{text} RLIKE r'{_DECIMAL_PATTERN}'")


def us_date(text: str) -> Column:
    """Parse a valid month/day/year date, regardless of session time zone and parser policy."""
    # Fast path: zero-padded dates, the common case, are reordered with substring at half the cost.
    return expr(f"""
        try_cast(CASE
            WHEN {text} RLIKE r'{_CANONICAL_US_DATE_PATTERN}' THEN concat_ws(
                '-', substring({text}, 7, 4), substring({text}, 1, 2), substring({text}, 4, 2))
            WHEN {text} RLIKE r'{_US_DATE_PATTERN}' THEN regexp_replace({text}, r'{_US_DATE_PATTERN}', '$3-$1-$2')
        END AS DATE)""")


def leading_iso_date(text: str) -> Column:
    """Parse a valid ``YYYY-MM-DD`` prefix as a date, ignoring any time that follows."""
    return expr(
        f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast(left({text}, 10) AS DATE), NULL)"
    )


def parsed_once(value: Column) -> Column:
    """Evaluate an expression once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression into the filter, which repeats an
    expensive parse for every condition. The optimizer cannot inline through a generator,
    so this wraps the value in one that yields exactly one row.
    """
    return explode(array(value))
