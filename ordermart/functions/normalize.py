"""Column expressions that clean or default raw values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  The one exception is :func:`city_normal_form`, which needs
Unicode decomposition and is applied to distinct spellings only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

UNKNOWN = "UNKNOWN"
DEFAULT_ZIP = "00000"

# Lifecycle rank of an order status in normal form; a row with a higher rank
# supersedes a lower one.  Anything else, NULL included, ranks 0.
STATUS_RANK = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 4,
    "shipped": 5,
    "delivered": 6,
    "canceled": 7,
    "unavailable": 7,
}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_zip(c: str | Column) -> Column:
    """Left-pad an all-digit zip shorter than five characters with zeros.

    Any other value (longer, not all digits, empty, NULL) is kept as it is.
    """
    z = col_(c)
    return F.when(z.rlike("^[0-9]{1,4}$"), F.lpad(z, 5, "0")).otherwise(z)


def text_or_unknown(c: str | Column) -> Column:
    """A missing text attribute becomes ``UNKNOWN``."""
    return F.coalesce(col_(c), F.lit(UNKNOWN))


def zero_if_null(c: str | Column, dtype: str | None = None) -> Column:
    """A missing number becomes zero of the column's own type."""
    column = col_(c)
    zero = F.lit(0)
    if dtype:
        zero = zero.cast(dtype)
    return F.coalesce(column, zero)


def zip_or_default(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.lit(DEFAULT_ZIP))


def status_normal_form(c: str | Column) -> Column:
    """Trimmed, lower-case order status; NULL stays NULL."""
    return F.lower(F.trim(col_(c)))


def status_rank(normal_status: str | Column) -> Column:
    expr = None
    for status, rank in STATUS_RANK.items():
        cond = col_(normal_status) == F.lit(status)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(0))


def label_normal_form(c: str | Column, missing: str = "unknown") -> Column:
    """Trimmed, lower case, each inner space as an underscore; NULL -> ``unknown``.

    Used for payment types and product categories, so ``Bank Slip`` and
    ``bank_slip`` land in one group.
    """
    return F.coalesce(F.translate(F.lower(F.trim(col_(c))), " ", "_"), F.lit(missing))


def _fold_city(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(StringType())
def city_normal_form(cities: pd.Series) -> pd.Series:
    """Unicode-decomposed, accents removed, lower case, trimmed, blanks collapsed."""
    return cities.map(_fold_city)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a zone-less timestamp, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from ``start`` to ``end`` ignoring time of day."""
    return F.datediff(F.to_date(col_(end)), F.to_date(col_(start)))
