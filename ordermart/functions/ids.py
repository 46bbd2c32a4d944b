"""Text ids in half their size, for steps that only compare them.

Most ids are lower-case hexadecimal text, which shuffle compression can't shrink.
Packed, two digits take one byte.  Any other text is kept as it is behind another
first byte, so two packed ids are equal exactly when their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLAIN, _HEX = bytearray(b"\x00"), bytearray(b"\x01")


def packed_id(name: str) -> Column:
    """The id in column ``name`` as bytes; NULL stays NULL."""
    text = F.col(name).cast("string")
    digits = F.unhex(text)
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.lit(_HEX), digits)).otherwise(
        F.concat(F.lit(_PLAIN), text.cast("binary"))
    )


def unpacked_id(name: str) -> Column:
    """The text of a packed id."""
    rest = F.expr(f"substring(`{name}`, 2)")
    return F.when(F.expr(f"substring(`{name}`, 1, 1)") == F.lit(_HEX), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def pack_ids(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the id columns ``names`` packed."""
    return df.withColumns({name: packed_id(name) for name in names})


def unpack_ids(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the packed id columns ``names`` as text again."""
    return df.withColumns({name: unpacked_id(name) for name in names})
