"""Text expressions: description flattening, discount percents, brand normal forms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DESCRIPTION_SEPARATOR = ". "

# The first run of digits immediately followed by '%' is the discount percent.
DISCOUNT_PATTERN = r"([0-9]+)%"


def flatten_description(fragments: Column) -> Column:
    """Join description fragments with '. ', skipping NULL elements; [] gives ''."""
    return F.array_join(fragments, DESCRIPTION_SEPARATOR)


def discount_percent(text: Column) -> Column:
    """Integer discount percent from text such as '30%', '-30%' or '30% off'."""
    digits = F.regexp_extract(text, DISCOUNT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def brand_normal_form(values: Column, once: bool = False) -> Column:
    """NFKC, full case folding, then white space trimmed and collapsed.

    Spark has no built-in NFKC normalisation or full case folding, so this is an
    Arrow-batched pandas UDF; callers apply it to distinct spellings only.  The
    function is built here so that it is shipped to Python workers by value and
    needs nothing from this package there.  With ``once``, later filters on the result stay
    behind it; Spark would otherwise evaluate it for them on the rows before the distinct.
    """

    def normalise(batch: pd.Series) -> pd.Series:
        import unicodedata

        def one(value):
            if value is None:
                return None
            folded = unicodedata.normalize("NFKC", value).casefold()
            return " ".join(folded.split())

        return batch.map(one)

    normal = F.pandas_udf(normalise, StringType())
    return (normal.asNondeterministic() if once else normal)(values)
