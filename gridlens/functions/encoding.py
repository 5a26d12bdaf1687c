"""Decoding landed bytes: UTF-8, or Windows-1252 as the fallback.

Spark 4 decodes only a few charsets without a legacy flag.  Windows-1252 is
ISO-8859-1 except for the block 0x80-0x9F, so we decode as ISO-8859-1 and then
translate that block to the Windows-1252 characters.  The five bytes that
Windows-1252 leaves undefined keep the code point of the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cp1252_block() -> tuple[str, str]:
    """ISO-8859-1 characters 0x80-0x9F and their Windows-1252 replacements, built from the codec."""
    source, target = [], []
    for byte in range(0x80, 0xA0):
        try:
            char = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        source.append(chr(byte))
        target.append(char)
    return "".join(source), "".join(target)


_CP1252_FROM, _CP1252_TO = _cp1252_block()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_utf8(raw: Column | str) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(_col(raw).cast("string"))


def decode_cp1252(raw: Column | str) -> Column:
    """Bytes decoded as Windows-1252."""
    return F.translate(F.decode(_col(raw), "ISO-8859-1"), _CP1252_FROM, _CP1252_TO)


def decode_with_fallback(raw: Column | str, use_utf8: Column) -> Column:
    """UTF-8 where ``use_utf8`` holds, else Windows-1252."""
    return F.when(use_utf8, _col(raw).cast("string")).otherwise(decode_cp1252(raw))
