"""Match text against a short list of substrings, such as keywords identifying municipal names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, col, contains, lit

# Search terms are manually maintained configuration and are inlined into a single expression.
MAX_SEARCH_TERMS = 1000


def _collect_search_terms(terms_df: DataFrame) -> list[str]:
    terms = [term for (term,) in terms_df.dropna().take(MAX_SEARCH_TERMS + 1)]
    if len(terms) > MAX_SEARCH_TERMS:
        raise ValueError(
            f"more than {MAX_SEARCH_TERMS} values of {terms_df.columns[0]} to look for"
        )
    return terms


def contains_any(text_col: str, terms_df: DataFrame) -> Column:
    """Check whether ``text_col`` contains any term in single-column ``terms_df``; never null."""
    matches = [
        contains(text_col, lit(term)) for term in _collect_search_terms(terms_df)
    ]
    return array_max(array(lit(False), *matches))


def _build_one_edit_regex(term: str) -> str:
    """Build a regex matching ``term`` with up to one code point inserted, deleted or replaced."""
    code_points = [rf"\x{{{ord(char):x}}}" for char in term]
    variants = (
        "".join([*code_points[:index], ".?", *code_points[index + skip :]])
        for index in range(len(code_points))
        for skip in (0, 1)
    )
    return f"(?s){'|'.join(variants)}"


def fuzzy_contains_any(text_col: str, terms_df: DataFrame) -> Column:
    """Check whether a substring of ``text_col`` is within one edit of any term; never null."""
    matches = [
        col(text_col).rlike(_build_one_edit_regex(term))
        for term in _collect_search_terms(terms_df)
    ]
    return array_max(array(lit(False), *matches))
