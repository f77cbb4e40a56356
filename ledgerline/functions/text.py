"""Decoding extract bytes to text inside the JVM.

Windows-1251 is a single-byte charset: bytes below 0x80 are ASCII and each
byte from 0x80 to 0xFF stands for one character. Decoding the bytes as
ISO-8859-1 gives one character per byte with the same code point, and
``translate`` then maps the upper half to the Windows-1251 characters, so
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

BOM = bytes([0xEF, 0xBB, 0xBF])


def _cp1251_upper_half() -> tuple[str, str]:
    src, dst = [], []
    for b in range(0x80, 0x100):
        src.append(chr(b))
        try:
            dst.append(bytes([b]).decode("cp1251"))
        except UnicodeDecodeError:
            dst.append("�")
    return "".join(src), "".join(dst)


_LATIN1_HIGH, _CP1251_HIGH = _cp1251_upper_half()


def decode_cp1251(raw: Column) -> Column:
    return F.translate(F.decode(raw, "ISO-8859-1"), _LATIN1_HIGH, _CP1251_HIGH)


def decode_utf8(raw: Column) -> Column:
    return F.decode(raw, "UTF-8")


def is_valid_utf8(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def is_ascii(raw: Column) -> Column:
    return F.decode(raw, "ISO-8859-1").rlike(r"\A[\x00-\x7F]*\z")


def starts_with_bom(raw: Column) -> Column:
    return F.coalesce(F.substring(raw, 1, 3) == F.lit(bytearray(BOM)), F.lit(False))


def drop_bom(raw: Column) -> Column:
    return F.when(starts_with_bom(raw), F.substring(raw, 4, 2147483647)).otherwise(raw)


def drop_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def split_fields(text: Column, sep: str) -> Column:
    """Fields of one CSV line as an array, with '"' quoting: a quoted field
    may contain the separator, and a doubled quote inside it stands for one
    quote. Text between the closing quote and the separator belongs to the
    field. Unquoted fields are kept verbatim; empty fields become NULL."""
    # Every field is matched together with the separator before it (the
    # line gets one in front), so no match is empty and an empty first
    # field cannot make the scan skip a character.
    # Possessive repeats keep the matcher from recursing on long fields.
    pattern = F.lit(sep + '("(?:[^"]++|"")*+"[^' + sep + ']*|[^' + sep + ']*)')
    raw = F.regexp_extract_all(F.concat(F.lit(sep), text), pattern, F.lit(1))

    def unquote(x: Column) -> Column:
        quoted = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'
        inner = F.replace(F.regexp_extract(x, quoted, 1), F.lit('""'), F.lit('"'))
        v = F.when(x.rlike(quoted), F.concat(inner, F.regexp_extract(x, quoted, 2))).otherwise(x)
        return F.when(v == "", F.lit(None).cast("string")).otherwise(v)

    return F.transform(raw, unquote)
