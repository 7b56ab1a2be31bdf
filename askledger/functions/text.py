"""String extraction helpers. Each returns null instead of an empty string when nothing matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cited URIs often lack a scheme or contain spaces and underscores, which `parse_url` rejects.
HOST_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?"  # scheme
    r"(?:[^/?#]*@)?"  # userinfo
    r"([^/?#]*?)"
    r"(?::[0-9]*)?"  # port
    r"(?:[/?#]|\z)"
)

# The segment of a resource name that identifies the app.
ENGINE_PATTERN = r"/engines/([^/]+)"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def host_of(uri: Column) -> Column:
    """Extract the host from a possibly malformed URI, without userinfo or port, preserving case."""
    return null_if_empty(F.regexp_extract(uri, HOST_PATTERN, 1))


def engine_of(resource_name: Column) -> Column:
    """Extract the app ID from a resource name."""
    return F.nullif(F.regexp_extract(resource_name, ENGINE_PATTERN, 1), F.lit(""))


def join_non_null(texts: Column, separator: str) -> Column:
    """Join an array's non-null strings, including empty ones. Return null if there are none."""
    # Bind the filtered array to a lambda variable via a one-element array to evaluate it only once.
    joined = F.transform(
        F.array(F.filter(texts, lambda text: text.isNotNull())),
        lambda non_null: F.when(
            F.size(non_null) > 0, F.array_join(non_null, separator)
        ),
    )
    return joined[0]


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes in a file path without converting plus signs to spaces."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
