"""Helpers for extracting fields from embedded HTML tables and building hash keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
)

# Matches a header cell followed by a non-empty value cell with no nested tags.
_FIELD_PATTERN = r"<th>{header}</th>\s*<td>([^<]+)</td>"
_ANY_FIELD_PATTERN = _FIELD_PATTERN.format(header="([^<]+)")


def extract_html_field(html: str, header: str) -> Column:
    """Extract the first value for ``header`` without trimming or unescaping it. Return null if there is no match."""
    return nullif(
        regexp_extract(html, _FIELD_PATTERN.format(header=re.escape(header)), 1),
        lit(""),
    )


def extract_html_headers(html: str) -> Column:
    """Extract all field headers in order, including duplicates."""
    return regexp_extract_all(html, lit(_ANY_FIELD_PATTERN), 1)


def extract_html_values(html: str) -> Column:
    """Extract all field values, aligned by position with :func:`extract_html_headers`."""
    return regexp_extract_all(html, lit(_ANY_FIELD_PATTERN), 2)


def surrogate_key(prefix: str, text: Column | str) -> Column:
    """Return ``prefix`` followed by the MD5 hash of ``text``, or null if ``text`` is null."""
    return concat(lit(prefix), md5(text))


def fingerprint(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of the exact values of string columns. Null hashes differently from any string."""
    digests = ", ".join(f"coalesce(sha2({column}, 256), '-')" for column in columns)
    return expr(f"unhex(sha2(concat({digests}), 256))")
