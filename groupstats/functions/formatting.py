"""Fixed-decimal text for report files.

Spark's ``format_string`` and ``bround`` round the shortest decimal form of
a double (1.015 becomes 1.02) rather than its exact binary value (which is
just below 1.015). Reports must be correctly rounded, so the text is made
with Python's formatting in an Arrow-batched UDF. Reports are aggregated
tables, so this never touches observation rows.
"""

from __future__ import annotations

import sys
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Ship this module's code with the UDFs that use it, so Python workers do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fixed(values: pd.Series, decimals: int) -> pd.Series:
    def one(v):
        if v is None or pd.isna(v):
            return None
        text = f"{float(v):.{decimals}f}"
        if text.startswith("-") and float(text) == 0.0:
            text = text[1:]
        return text
    return values.map(one).astype(object)


@F.pandas_udf(StringType())
def _fixed2(values: pd.Series) -> pd.Series:
    return _fixed(values, 2)


@F.pandas_udf(StringType())
def _fixed6(values: pd.Series) -> pd.Series:
    return _fixed(values, 6)


_BY_DECIMALS = {2: _fixed2, 6: _fixed6}


def fixed_decimals(c, decimals: int) -> Column:
    """Column: the number as text with exactly ``decimals`` decimals.

    Null stays null (an empty CSV field); zero carries no sign.
    """
    if decimals not in _BY_DECIMALS:
        raise ValueError(f"supported decimals: {sorted(_BY_DECIMALS)}")
    c = F.col(c) if isinstance(c, str) else c
    return _BY_DECIMALS[decimals](c.cast("double"))
