"""Text helpers: statement slicing by UTF-16 byte offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.common import col


def statement_text(batch: str | Column, start_offset: str | Column, end_offset: str | Column) -> Column:
    """The running statement cut from its batch by the server's byte offsets.

    Offsets count UTF-16 bytes (two per code unit) and the end is inclusive;
    ``-1`` means the end of the batch.  The batch is encoded as UTF-16LE so that
    characters outside the Basic Multilingual Plane count as two units, exactly
    as the server counts them, and the slice is decoded back.  A NULL batch gives
    NULL; a slice running past the end stops at the end.
    """
    raw = F.encode(col(batch), "UTF-16LE")
    s = col(start_offset)
    e = F.when(col(end_offset) == -1, F.octet_length(raw)).otherwise(col(end_offset))
    # Integer division truncates toward zero, as the server's does.
    units = ((e - s) / 2).cast("int") + 1
    first_byte = (s / 2).cast("int") * 2 + 1
    sliced = F.substring(raw, first_byte, F.greatest(units, F.lit(0)) * 2)
    return F.when(col(batch).isNull(), F.lit(None).cast("string")).otherwise(
        F.decode(_mend_surrogates(sliced), "UTF-16LE"))


#: U+FFFD, the replacement character, in UTF-16LE.
_REPLACEMENT_HEX = "FDFF"


def _mend_surrogates(b: Column) -> Column:
    """Replace a surrogate half left at either end of a UTF-16LE slice with U+FFFD.

    An offset can fall inside a character outside the Basic Multilingual Plane;
    the half that remains cannot be decoded, so it is shown as U+FFFD.
    """
    lead = F.hex(F.substring(b, 2, 1)).isin("DC", "DD", "DE", "DF")
    b1 = F.when(lead, F.substring(b, 3, 2**30)).otherwise(b)
    n1 = F.octet_length(b1)
    trail = (n1 >= 2) & F.hex(F.substring(b1, n1, 1)).isin("D8", "D9", "DA", "DB")
    b2 = F.when(trail, F.substring(b1, 1, n1 - 2)).otherwise(b1)
    mark, nothing = F.unhex(F.lit(_REPLACEMENT_HEX)), F.unhex(F.lit(""))
    return F.concat(F.when(lead, mark).otherwise(nothing), b2, F.when(trail, mark).otherwise(nothing))
