"""Normalize street names so that different spellings compare equal."""

import re
from collections.abc import Sequence

# Word characters: the Hebrew letters and the ASCII digits.
WORD_CHARACTERS = "א-ת0-9"

# Honorifics that some sources put before a person's name and others omit.
TITLE_WORDS = ("הרב", "פרופ", "פרופסור", "דר", "דוקטור", "הנשיא")

# Sentinel value that the sources use for a missing street.
PLACEHOLDER_SIGNATURE = "0"


def street_signature(
    name: str,
    word_characters: str = WORD_CHARACTERS,
    titles: Sequence[str] = TITLE_WORDS,
) -> str:
    """Return the name's words, excluding titles, sorted and joined by spaces; empty if none remain.

    ``word_characters`` is the body of a regex character class. Any other character is a delimiter.
    """
    char_class = f"[{word_characters}]"
    title_pattern = "|".join(re.escape(title) for title in titles)
    word_pattern = f"(?<!{char_class})(?!(?:{title_pattern})(?!{char_class})){char_class}+".replace(
        "'", r"\x27"
    )
    return (
        f"concat_ws(' ', sort_array(regexp_extract_all({name}, r'{word_pattern}', 0)))"
    )


def id_join_key(street_id: str) -> str:
    """Build a street id join key that cannot collide with a signature, so both can share a column."""
    return f"concat('#', string({street_id}))"


def name_join_key(signature: str = "street_signature") -> str:
    """Build a join key from a signature; null for the missing-street placeholder."""
    return f"nullif({signature}, '{PLACEHOLDER_SIGNATURE}')"
