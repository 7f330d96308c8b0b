"""Text helpers that treat white space as Unicode does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character with Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def stripped(text: Column | str) -> Column:
    """``text`` without outer white space."""
    return F.btrim(text, F.lit(WHITE_SPACE))
