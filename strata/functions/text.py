"""Match keys for text: company names and website hosts."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the task so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _name_key(s: str | None) -> str | None:
    if s is None:
        return None
    key = " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    return key or None


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFKC, case folding, trimmed, inner white space collapsed (Arrow-batched; Spark has no NFKC)."""
    return names.map(_name_key, na_action="ignore")


def host_key(website: Column) -> Column:
    """Lower-cased host without scheme or leading ``www.``, up to the first slash; NULL if empty."""
    host = F.regexp_extract(F.lower(website), r"^(?:[a-z][a-z0-9+.\-]*://)?(?:www\.)?([^/]*)", 1)
    return F.when(website.isNotNull() & (host != ""), host)
