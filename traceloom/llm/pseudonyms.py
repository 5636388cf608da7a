"""Replace PII with format-preserving pseudonyms using only Spark SQL expressions.

A pseudonym is a keyed permutation of the value (see `feistel` and `pii_formats`). The mapping is
one-to-one and consistent across documents, and needs no lookup table or shuffle. Anyone with the
key can restore the original values.

The key's digest appears in the query plan, so treat Spark event logs as being as sensitive as the
key. Formats with a small domain, such as dates, can be enumerated by a chosen-plaintext attack.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traceloom.llm.columns import let, pack_row, text_or_empty, unpack_row
from traceloom.llm.feistel import FeistelCipher
from traceloom.llm.pii_formats import PII_FORMATS, PiiFormat, interleave

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))

# A match must not start or end inside a word or a dotted number.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?![0-9A-Za-z]|\.[0-9])"


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = PII_KINDS,
    text_col: str = "text",
) -> DataFrame:
    """Pseudonymize `text_col` and add `pii`, listing each value's `kind` and `replacement` in order.

    Values that fail validation are left unchanged. Null text stays null and gets an empty `pii`.
    """
    return _rewrite_pii(docs, FeistelCipher(key), kinds, text_col)


def depseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = PII_KINDS,
    text_col: str = "text",
) -> DataFrame:
    """Reverse `pseudonymize` given the same key and kinds; `pii` lists the original values."""
    return _rewrite_pii(docs, FeistelCipher(key, inverse=True), kinds, text_col)


def _rewrite_pii(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str], text_col: str
) -> DataFrame:
    if not cipher.key or not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"expected a key, and some of the kinds {PII_KINDS}")
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    patterns = dict.fromkeys(fmt.pattern for fmt in formats)
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(patterns)}){_RIGHT_BOUNDARY}"
    text = F.col(text_col).cast("string")

    def apply_replacements(replacements: Column) -> Column:
        valid_replacements = F.filter(
            replacements, lambda entry: entry["kind"].isNotNull()
        )
        new_text = interleave(F.split(text, pattern), replacements["replacement"])
        new_text = F.when(F.size(valid_replacements) > 0, new_text).otherwise(text)
        return F.struct(new_text.alias("new_text"), valid_replacements.alias("pii"))

    matches = F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)
    replacements = F.transform(
        matches, lambda match: _build_replacement(match, formats, cipher)
    )
    # Use the `inline` generator so the struct is evaluated once for both output columns.
    rows = docs.select(
        pack_row(), F.inline(F.array(let(replacements, apply_replacements)))
    )
    return unpack_row(
        rows.withColumn("row", rows.row.withField(text_col, rows.new_text)), ["pii"]
    )


def _build_replacement(
    match: Column, formats: Sequence[PiiFormat], cipher: FeistelCipher
) -> Column:
    """Build a (`kind`, `replacement`) struct. Invalid matches keep their text, with a null kind."""

    def to_struct(kind: str | None, replacement: Column) -> Column:
        return F.struct(
            F.lit(kind).cast("string").alias("kind"), replacement.alias("replacement")
        )

    def try_format(fmt: PiiFormat) -> Column:
        pseudonym = F.when(
            match.rlike(f"^(?:{fmt.pattern})$"), fmt.pseudonym(match, cipher)
        )
        return let(
            pseudonym,
            lambda value: F.when(value.isNotNull(), to_struct(fmt.kind, value)),
        )

    return F.coalesce(*map(try_format, formats), to_struct(None, match))
