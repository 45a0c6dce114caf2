"""URL parsing expressions.

URLs must conform to RFC 2396, except that non-ASCII letters are allowed outside the host.
Malformed URLs return null instead of raising an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Before the host: optional scheme, two slashes and optional user info. After it: optional port.
_HOST_PREFIX_PATTERN = r"^(?:[^:/?#]++:)?//(?:[^/?#@]*+@)*+"
_HOST_SUFFIX_PATTERN = r"(?::\d*+)?(?:[/?#]|$)"


def url_host(url: Column) -> Column:
    """Extract the raw host without user info or port; return null if no ``//`` precedes it."""
    host = F.regexp_extract(
        url, f"{_HOST_PREFIX_PATTERN}([^/?#:]++){_HOST_SUFFIX_PATTERN}", 1
    )
    return F.when((host != "") & _parse_url_part(url, "AUTHORITY").isNotNull(), host)


def url_path(url: Column) -> Column:
    """Extract the raw path, preserving percent-encoding."""
    return _parse_url_part(url, "PATH")


def url_parameter(url: Column, name: str) -> Column:
    """Return the decoded value of the first query parameter that exactly matches ``name``."""
    return F.try_url_decode(_parse_url_part(url, "QUERY", F.lit(name)))


def url_parameter_for_host(url: Column, host: str, name: str) -> Column:
    """Apply ``url_parameter`` to URLs whose host is exactly ``host``; skip parsing the rest."""
    matches_host = url.startswith(f"https://{host}/") | (
        url.contains(host)
        & url.rlike(f"{_HOST_PREFIX_PATTERN}{re.escape(host)}{_HOST_SUFFIX_PATTERN}")
    )
    return F.when(matches_host, url_parameter(url, name))


def _parse_url_part(url: Column, part: str, key: Column | None = None) -> Column:
    # Spark's parser is more lenient: it accepts square brackets, and most non-ASCII characters
    # in any position.
    has_brackets = url.contains("[") | url.contains("]")
    has_non_ascii = F.octet_length(url) != F.length(url)
    has_invalid_chars = has_non_ascii & url.rlike(
        _HOST_PREFIX_PATTERN + r"[^/?#]*[^\x00-\x7F]|[^\x00-\x7F\p{L}]"
    )
    return F.when(
        ~has_brackets & ~has_invalid_chars, F.try_parse_url(url, F.lit(part), key)
    )
