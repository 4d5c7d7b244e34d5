"""Repair text whose UTF-8 bytes were decoded as Latin-1 or Windows-1252."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.text import col


def _cp1252_specials() -> tuple[str, str]:
    """Windows-1252 characters of bytes 0x80-0x9F and the Latin-1 characters
    of the same bytes, derived from Python's codec tables."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(ch)
        dst.append(chr(b))
    return "".join(src), "".join(dst)


CP1252_CHARS, LATIN1_CHARS = _cp1252_specials()


def repair_mojibake(c: str | Column) -> Column:
    """Undo one round of UTF-8 read as Latin-1/Windows-1252.

    A value is repaired when every character maps to one byte (Windows-1252
    characters first become their Latin-1 byte twins) and those bytes are
    valid UTF-8 decoding to a different text. Anything else, and NULL, is
    returned unchanged. Pure ASCII and correctly decoded text stay as they are.
    """
    text = col(c)
    as_latin1 = F.translate(text, CP1252_CHARS, LATIN1_CHARS)
    single_byte = as_latin1.rlike("^[\\x{00}-\\x{FF}]*$")
    decoded = F.try_validate_utf8(F.encode(F.when(single_byte, as_latin1), "ISO-8859-1").cast("string"))
    return F.when(single_byte & decoded.isNotNull() & (decoded != text), decoded).otherwise(text)
