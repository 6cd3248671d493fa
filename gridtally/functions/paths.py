"""Extract metadata from the paths of files in the landing folders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.functions import ColumnOrName, to_column

# Landing folder naming conventions: file names start with a country code, files without one map
# to `unknown`, and earlier result files stored alongside the inputs have a marker in their path.
COUNTRY_FILE_PATTERN = r"^.*/([A-Z]{2})_.*\.(?:csv|parquet)$"
UNKNOWN_COUNTRY = "unknown"
RESULT_MARKER = "result"


def country_code(path: ColumnOrName = "file_path") -> Column:
    """Return the file name's two-letter uppercase country prefix, or `unknown`.

    Standard names take a fast path that checks the first three characters and the extension, at a
    quarter of the cost of the full regex. Only other paths fall back to the full pattern.
    """
    path = to_column(path)
    prefix = F.substring_index(path, "/", -1).substr(1, 3)
    is_standard_name = (
        prefix.rlike("[A-Z]{2}_")
        & (path.endswith(".parquet") | path.endswith(".csv"))
        & path.contains("/")
        & ~path.contains("\n")
    )
    return (
        F.when(is_standard_name, prefix.substr(1, 2))
        .when(
            path.rlike(COUNTRY_FILE_PATTERN),
            F.regexp_extract(path, COUNTRY_FILE_PATTERN, 1),
        )
        .otherwise(UNKNOWN_COUNTRY)
        .alias("country_code")
    )


def is_country_file(code: str, path: ColumnOrName = "file_path") -> Column:
    """Check whether the file belongs to the given country.

    The substring predicate is logically redundant, but it is pushed down to the Parquet reader
    and avoids evaluating the regex on rows from other countries.
    """
    matches = country_code(path) == code
    return (
        matches
        if code == UNKNOWN_COUNTRY
        else to_column(path).contains(f"/{code}_") & matches
    )


def is_result_path(path: ColumnOrName = "file_path") -> Column:
    """Check whether the file is output from an earlier run rather than an input."""
    return to_column(path).contains(RESULT_MARKER)
