"""String validation, escaping and encoding helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that `url_encode` emits without percent-encoding, other than letters, digits and `-`.
_EXTRA_URL_ESCAPES = {"+": "%20", "*": "%2A", ".": "%2E", "_": "%5F"}


def non_empty(*column_names: str) -> Column:
    """Check that all the given columns are non-null and non-empty. The result is never null."""
    return F.expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND `{name}` <> ''" for name in column_names
        )
    )


def sql_text(text: str) -> str:
    """Quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_each(expression: str, replacements: dict[str, str]) -> str:
    """Build SQL that applies literal replacements to a SQL `expression`, in the order given."""
    for old, new in replacements.items():
        expression = f"replace({expression}, {sql_text(old)}, {sql_text(new)})"
    return expression


def safe_file_name(key_col: str, suffix: str) -> Column:
    """Build a file name by percent-encoding `key_col` and appending `suffix`.

    Every UTF-8 byte except ASCII letters, digits and `-` is encoded as %XX. Distinct keys get
    distinct names, and no key can produce a hidden file or a path traversal.
    """
    encoded = replace_each(f"url_encode({key_col})", _EXTRA_URL_ESCAPES)
    return F.concat(F.expr(encoded), F.lit(suffix))


def short_file_name(key_col: str, suffix: str) -> Column:
    """Build a file name from a readable prefix of `key_col`, a hash of the full key and `suffix`.

    Unlike `safe_file_name`, this supports keys of any length and case-insensitive file systems.
    """
    slug = F.regexp_replace(F.substring(key_col, 1, 80), "[^A-Za-z0-9]+", "-")
    return F.concat(
        slug, F.lit("-"), F.substring(F.sha2(key_col, 256), 1, 32), F.lit(suffix)
    )


def leading_word(activity: Column) -> Column:
    """Normalize an activity to its lowercased leading ASCII letters, if it has any.

    Use as a classifier to merge different spellings of the same activity.
    """
    letters = F.regexp_extract(activity, "^[A-Za-z]+", 0)
    return F.when(letters != "", F.lower(letters)).otherwise(activity)
