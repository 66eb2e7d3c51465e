"""Text normalisation for tag spelling reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@F.pandas_udf("string")
def _normal_form(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else v.strip().casefold())


def normal_form(value: Column) -> Column:
    """Trim leading and trailing Unicode white space, then apply full Unicode case folding.

    Spark's lower() maps characters one to one, so it cannot fold 'ß' to 'ss'; this
    Arrow-batched UDF is applied to distinct values only.
    """
    return _normal_form(value)
