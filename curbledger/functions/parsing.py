"""Parse raw strings into typed values. Malformed input becomes null, even in ANSI mode."""

INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# The two timestamp formats used by the feeds: dd/MM/yyyy H:mm and dd/MM/yyyy HH:mm:ss.
MINUTE_TIMESTAMP_PATTERN = r"^ *(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d?:\d\d) *\z"
SECOND_TIMESTAMP_PATTERN = r"^ *(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d:\d\d) *\z"

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Epoch milliseconds of the first and last instant of the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse an optionally signed integer that fits ``sql_type``; ``12.0`` and ``61-12`` yield null."""
    return (
        f"IF({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS {sql_type}), NULL)"
    )


def number(text: str) -> str:
    """Parse a finite decimal number with an optional fraction and exponent."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}' AND abs({value}) < double('inf'), {value}, NULL)"


def extract_first_digits(text: str) -> str:
    """Extract the first run of digits, e.g. from the house number ``12a``; empty if there is none."""
    return rf"regexp_extract({text}, r'\d+', 0)"


def strip_unit(text: str) -> str:
    """Keep only the digits, decimal points and minus signs of a quantity such as ``1,250.5 m``."""
    return f"regexp_replace({text}, '[^0-9.-]+', '')"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces."""
    return f"(coalesce(trim({text}), '') = '')"


def parse_timestamp_ntz(text: str, pattern: str) -> str:
    """Parse a TIMESTAMP_NTZ that matches ``MINUTE_TIMESTAMP_PATTERN`` or ``SECOND_TIMESTAMP_PATTERN``.

    The session time zone is ignored, so times in a daylight saving gap are preserved.
    """
    iso_text = f"regexp_replace({text}, r'{pattern}', '$3-$2-$1 $4')"
    return f"IF({text} RLIKE r'{pattern}', try_cast({iso_text} AS TIMESTAMP_NTZ), NULL)"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC; null outside the years 1 to 9999."""
    in_range = f"{millis} BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS}"
    days = f"int({millis} DIV 86400000)"
    seconds = f"{millis} % 86400000 * 0.001"
    return f"IF({in_range}, {EPOCH} + make_dt_interval({days}, 0, 0, {seconds}), NULL)"


def seconds_between(start: str, end: str) -> str:
    """Return the signed difference in whole seconds between two TIMESTAMP_NTZ values."""
    return f"CAST({end} - {start} AS BIGINT)"
