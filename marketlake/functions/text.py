"""Text normalisation for place names.

Spark has no Unicode normalisation built in, so the normal form runs in
Python as an Arrow-batched pandas UDF. Callers apply it to distinct
spellings, not to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_place_text(s: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case, trim and
    collapse inner white space runs to one space."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def normal_place(cities: pd.Series) -> pd.Series:
    """Vectorised ``normal_place_text`` over a batch of place names."""
    return cities.map(normal_place_text)


def tidy_place_text(s: str | None) -> str | None:
    """Lower case, trimmed, inner white space runs as one space, accents kept and composed."""
    return None if s is None else unicodedata.normalize("NFC", " ".join(s.lower().split()))


@F.pandas_udf(T.StringType())
def tidy_place(cities: pd.Series) -> pd.Series:
    """Vectorised ``tidy_place_text`` over a batch of place names."""
    return cities.map(tidy_place_text)
