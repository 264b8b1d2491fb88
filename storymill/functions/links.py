"""URL parsing expressions. These use regexes because ``parse_url`` rejects malformed URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, regexp_extract, when

from storymill.functions.text import ascii_lower

# These capture, in order: the host of an HTTP(S) URL, the authority for any scheme, and the host and path plus query.
_DOMAIN_PATTERN = r"https?://([^/]+)"
_AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
_HTTP_URL_PATTERN = r"(?i)^https?://(?:www\.)?([^/?#]*)([^#]*)"


def extract_domain(url: Column) -> Column:
    """Extract the unnormalized text between the first lowercase ``http(s)://`` and the next slash; '' if no match."""
    return regexp_extract(url, _DOMAIN_PATTERN, 1)


def extract_authority(url: Column) -> Column:
    """Extract the URL authority for any scheme, up to the first ``/``, ``?`` or ``#``; '' if no match."""
    return regexp_extract(url, _AUTHORITY_PATTERN, 1)


def canonical_link(url: Column) -> Column:
    """Normalize a URL: strip the scheme, ``www.`` and fragment and lowercase the host; null if not HTTP(S)."""
    host = regexp_extract(url, _HTTP_URL_PATTERN, 1)
    path_and_query = regexp_extract(url, _HTTP_URL_PATTERN, 2)
    return when(url.rlike(_HTTP_URL_PATTERN), concat(ascii_lower(host), path_and_query))


def has_domain() -> Column:
    """Return whether a story has a non-empty domain. Null means no URL, and '' means a URL without a host."""
    return col("domain").isNotNull() & (col("domain") != "")
