"""URL normalization, so that variants of the same page's URL compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_STRAY_CHARACTERS = r"^[\x00-\x20]+|[\t\r\n]"
_EMPTY_PARAMETER = r"(?s)^((?:https?:)?//.*/[^/;]*);\z"
_HOST = rf"^(?:{_SCHEME})?//([^/]*)"


def normalized_url(url: Column) -> Column:
    """Return the URL without its query string and fragment.

    Also removes leading control characters and spaces, tabs, line breaks and an empty `;` parameter, and
    lowercases the scheme. The host, path, trailing slash and percent-encoding are preserved.
    """
    base_url = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    # Fast path: almost no URLs need further cleanup, and byte comparisons are far cheaper than regexes.
    is_clean = (url.startswith("https://") | url.startswith("http://")) & ~(
        url.contains(";") | url.contains("\t") | url.contains("\r") | url.contains("\n")
    )
    return F.when(is_clean, base_url).otherwise(_clean_url(base_url))


def _clean_url(url: Column) -> Column:
    url = F.regexp_replace(url, _STRAY_CHARACTERS, "")
    url = F.overlay(url, F.lower(F.regexp_extract(url, f"^{_SCHEME}", 0)), 1)
    return F.regexp_replace(url, _EMPTY_PARAMETER, "$1")


def has_broken_host(url: Column) -> Column:
    """Check whether a raw URL's host contains only one of `[` and `]`. Returns false for null."""
    host = F.regexp_extract(normalized_url(url), _HOST, 1)
    has_bracket = url.contains("[") | url.contains("]")
    return F.when(has_bracket, host.contains("[") != host.contains("]")).otherwise(
        False
    )


def site_section(url: Column) -> Column:
    """Return the first path segment of an absolute URL, or an empty string if it has none."""
    return F.coalesce(F.get(F.split(url, "/", 5), 3), F.lit(""))
