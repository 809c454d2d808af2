"""Text matching helpers: width- and case-insensitive keywords, search tokens."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfkc_lower(values: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation followed by lower-casing.

    Spark has no built-in Unicode normalisation, so this small helper runs
    vectorised over Arrow batches. NFKC folds full- and half-width forms;
    accents and kana type are kept.
    """
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFKC", v).lower(),
        na_action="ignore",
    )


@F.pandas_udf(T.StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation (full-width letters and digits become ASCII)."""
    return values.map(lambda v: unicodedata.normalize("NFKC", v), na_action="ignore")


def fold_keyword(keyword: str) -> str:
    """The same folding as ``nfkc_lower``, applied to a search argument in Python."""
    return unicodedata.normalize("NFKC", keyword).lower()


def contains_folded(col: Column | str, keyword: str) -> Column:
    """True where the text contains ``keyword`` literally, ignoring case and width.

    The keyword is plain text: '%', '_' and brackets are ordinary characters.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.contains(nfkc_lower(c), F.lit(fold_keyword(keyword)))


def same_text(col: str, value: str) -> Column:
    """True where a code or name equals ``value`` apart from case."""
    return F.lower(F.col(col)) == value.lower()


# Search tokens: runs of Han, Hiragana or Katakana characters (with the
# prolonged sound mark), or runs of other letters and digits.
CJK_RUN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー]+"
WORD_RUN = r"[[\p{L}\p{N}]&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー]]+"
TOKEN_RUN = f"{CJK_RUN}|{WORD_RUN}"


def search_tokens(col: Column | str) -> Column:
    """Array of search tokens of lower-cased text.

    Letter and digit runs are tokens as they are; a run of Japanese script
    yields its overlapping two-character pieces, or itself when it is a single
    character.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(F.lower(c), F.lit(TOKEN_RUN), 0)

    def split_run(run: Column) -> Column:
        n = F.length(run)
        bigrams = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(run, i, 2))
        return F.when(run.rlike(f"^{CJK_RUN}$") & (n > 1), bigrams).otherwise(F.array(run))

    return F.flatten(F.transform(runs, split_run))
