"""Player name normalisation used to match exclusion requests to players."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Whitespace as Python's str methods see it among ASCII characters: space, tab,
# line feed, vertical tab, form feed, carriage return and the four separator
# controls 0x1c-0x1f (which Java's \s does not include).
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r\x1C-\x1F]"


# The Arrow UDF below is shipped to Python workers by value, so executors do
# not need this package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ascii_fold(name: str) -> str:
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")


@pandas_udf(StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """NFKD-decompose and drop every non-ASCII character, in Arrow batches.

    Spark has no NFKD function, so this is the one step done in Python; the
    rest of the normalisation runs in the JVM.
    """
    return names.map(lambda n: None if n is None else _ascii_fold(n))


def normalize_name(col: Column) -> Column:
    """Name as used for matching: accents folded, only letters and single
    spaces kept, trimmed and lower-cased. Digits, hyphens, dots and
    apostrophes are deleted without leaving a space. Null stays null."""
    folded = ascii_fold(col)
    letters = F.regexp_replace(folded, r"[^a-zA-Z \t\n\x0B\f\r\x1C-\x1F]", "")
    spaced = F.regexp_replace(letters, WHITESPACE_CLASS + "+", " ")
    return F.lower(F.trim(spaced))
