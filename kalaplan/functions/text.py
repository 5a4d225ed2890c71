"""Text keys for matching Persian names across sources.

Names arrive with look-alike letters (Arabic yeh U+064A vs Persian yeh
U+06CC), padding, and zero-width non-joiners. Matching rules stay narrow on
purpose: dimension lookups fold only the two yehs and trims; workbook/table
matching uses the looser keys of :func:`name_keys`.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalaplan.functions.lenient import clean_text

ARABIC_YEH = "ي"
PERSIAN_YEH = "ی"

# Distributor stock status literals accepted by the stock extract: on hand
# (spelled with Arabic yeh U+064A) and in transit.
STATUS_ON_HAND = "موجودي"   # موجودي
STATUS_IN_TRANSIT = "در راه"     # در راه
# Delivery receipt status meaning "received" (spelled with Persian yeh U+06CC).
STATUS_RECEIVED = "رسید شده"  # رسید شده

_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def rtrim_spaces(c: Column) -> Column:
    """Drop trailing white space only (leading space still counts)."""
    return F.regexp_replace(c, _WS + "+$", "")


def title_key(c: Column) -> Column:
    """Dimension lookup key: trimmed at both ends, Arabic yeh read as Persian yeh."""
    return F.translate(clean_text(c), ARABIC_YEH, PERSIAN_YEH)


def factory_from_filename(name: Column) -> Column:
    """Text between the first and second hyphen of a workbook name, trimmed; null if absent or empty."""
    part = F.regexp_extract(name, r"^[^-]*-([^-]*)-", 1)
    has_two = name.rlike(r"^[^-]*-[^-]*-")
    value = clean_text(part)
    return F.when(has_two & (F.length(value) > 0), value)


def _ship() -> None:
    from pyspark.sql import SparkSession

    from kalaplan.session import ship_package
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


def match_base(c: Column) -> Column:
    """Trimmed, with Unicode format characters (category Cf) and all white space removed."""
    return F.regexp_replace(F.regexp_replace(clean_text(c), r"\p{Cf}", ""), _WS, "")


def _normal_forms(values: pd.Series) -> pd.DataFrame:
    def keys(v):
        if v is None:
            return [None, None, None, None]
        return [unicodedata.normalize(form, v).lower() for form in ("NFC", "NFD", "NFKC", "NFKD")]
    rows = [keys(v) for v in values]
    return pd.DataFrame(rows, columns=["key_nfc", "key_nfd", "key_nfkc", "key_nfkd"])


_KEY_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                            ("key_nfc", "key_nfd", "key_nfkc", "key_nfkd")])


@F.pandas_udf(_KEY_SCHEMA)
def _normal_form_keys(values: pd.Series) -> pd.DataFrame:
    return _normal_forms(values)


def name_keys(c: Column) -> Column:
    """Struct of four comparison keys (NFC, NFD, NFKC, NFKD, each lower-cased) of
    :func:`match_base`. Spark has no Unicode normaliser, so this one step runs
    as an Arrow-batched pandas UDF; apply it to distinct names only."""
    _ship()
    return _normal_form_keys(match_base(c))


def _forms(v):
    if v is None:
        return None
    return [unicodedata.normalize(form, v).lower() for form in ("NFC", "NFD", "NFKC", "NFKD")]


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _normal_form_key_lists(values: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else [_forms(x) for x in v] for v in values])


def name_key_lists(texts: Column) -> Column:
    """For an array of texts, the array of their four comparison keys (same keys as
    :func:`name_keys`), computed in one Arrow batch per partition of rows."""
    _ship()
    base = F.transform(texts, lambda t: F.regexp_replace(F.regexp_replace(clean_text(t), r"\p{Cf}", ""), _WS, ""))
    return _normal_form_key_lists(base)


def keys_overlap(a: Column, b: Column) -> Column:
    """True when some key of ``a`` equals, contains or is contained in some key of ``b``."""
    return F.exists(a, lambda x: F.exists(b, lambda y: (x == y) | (F.instr(x, y) > 0) | (F.instr(y, x) > 0)))
