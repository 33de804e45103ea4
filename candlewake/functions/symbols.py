"""Asset classification and conversion between symbols and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    split,
    transform,
    url_encode,
    when,
)

from candlewake.functions.numbers import as_column

# Names that Spark would skip as hidden, that would split a path, or that already look escaped.
_UNSAFE_NAME = r"^[._%]|^\z|[/\p{Cntrl}]"

# Each series is stored as SYMBOL.csv at the root of the store.
SERIES_PATH_PATTERN = r"^([^/]+)\.csv\z"


def asset_class(feed_symbol: Column | str) -> Column:
    """Classify a symbol for feed routing: EXCHANGE:PAIR symbols are crypto, all others are stock."""
    return when(as_column(feed_symbol).contains(":"), "crypto").otherwise("stock")


def escape_name(name: Column | str, keep_unicode: bool = False) -> Column:
    """Escape a name for use as one path component. Unsafe names are URL-encoded and prefixed with "%".

    Non-ASCII names are escaped unless `keep_unicode` is set, since the JVM can only open them in a UTF-8 locale.
    """
    name = as_column(name)
    unsafe_pattern = _UNSAFE_NAME if keep_unicode else rf"{_UNSAFE_NAME}|\P{{ASCII}}"
    return when(
        name.rlike(unsafe_pattern), concat(lit("%"), url_encode(name))
    ).otherwise(name)


def escape_path(path: Column | str, keep_unicode: bool = False) -> Column:
    """Escape each component of a relative path to prevent path traversal."""
    return array_join(
        transform(split(path, "/"), lambda name: escape_name(name, keep_unicode)), "/"
    )


# The path decoding helpers return SQL strings because the catalog views also use them.


def unescape_name_sql(name: str) -> str:
    """Return a SQL expression that reverses `escape_name`."""
    return f"coalesce(if(startswith({name}, '%'), try_url_decode(substr({name}, 2)), NULL), {name})"


def relative_path_sql(folder: str, uri: str = "_metadata.file_path") -> str:
    """Return a SQL expression for a scanned file's path relative to `folder`, which must include its scheme."""
    depth = len([part for part in folder.split("/") if part])
    encoded_path = f"regexp_extract({uri}, '^(?:[^/]+/+){{{depth}}}(.*)', 1)"
    # Scanned paths are URIs, in which "+" is a literal plus sign rather than a space.
    return f"url_decode(replace({encoded_path}, '+', '%2B'))"


def symbol_from_path_sql(relative_path: str) -> str:
    """Return a SQL expression that extracts the symbol from a CSV store path, or null for non-series files."""
    return unescape_name_sql(
        f"nullif(regexp_extract({relative_path}, r'{SERIES_PATH_PATTERN}', 1), '')"
    )
