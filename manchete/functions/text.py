"""Expressions for tokenizing and hashing text, extracting URL sections and building article content text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The redundant a-z range is a fast path that skips the Unicode class lookup for most characters.
_TERM_PATTERN = r"[a-z\p{L}\p{N}_]{2,}"
_URL_SECTION_PATTERN = r"\.com/([^/]+)"


def terms(text: Column) -> Column:
    """Lowercase the text and extract all tokens of two or more letters, numbers or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def fingerprint(text: Column) -> Column:
    """Return the text's 32-byte SHA-256 hash, for use as a grouping or join key. Null input returns empty bytes."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def extract_url_section(url: Column) -> Column:
    """Return the first non-empty path segment that directly follows `.com/`, or null if there is none."""
    return F.nullif(F.regexp_extract(url, _URL_SECTION_PATTERN, 1), F.lit(""))


def content_text(keywords: Column, section: Column, group: Column) -> Column:
    """Join the keywords, repeating section and group after each so both are weighted like all keywords combined."""
    labels = F.concat_ws(" ", section, group)
    labelled_keywords = F.transform(
        keywords, lambda keyword: F.concat_ws(" ", keyword, labels)
    )
    return F.when(F.size(keywords) > 0, F.array_join(labelled_keywords, " ")).otherwise(
        labels
    )
