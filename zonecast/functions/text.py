"""Text normalisation for the zone lookup.

Borough and zone names in the lookup carry stray case, blanks and mixed Unicode
forms.  Trimming and lower-casing are built-in expressions; Unicode NFC has no
Spark SQL function, so it is a vectorised pandas UDF.  It is only ever applied
to the lookup's few hundred rows or to a final top-k, never to trip rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strip(c: Column) -> Column:
    """Any white space removed at both ends, not only blanks."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def trimmed_lower(c: Column | str) -> Column:
    """Lower-case with surrounding white space removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(_strip(c))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc_trimmed(c: Column | str) -> Column:
    """Surrounding white space removed, then Unicode NFC (composed) form."""
    c = F.col(c) if isinstance(c, str) else c
    return _strip(_nfc(c))
