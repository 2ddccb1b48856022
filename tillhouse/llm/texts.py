"""Helpers for passing text to Python UDFs and normalizing it."""

import string
import unicodedata

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
PUNCTUATION_AND_DIGITS_TO_SPACE = PUNCTUATION_TO_SPACE.translate(
    bytes.maketrans(string.digits.encode(), b" " * len(string.digits))
)
_PUNCTUATION_AND_WHITESPACE_TO_SPACE = PUNCTUATION_TO_SPACE.translate(
    bytes.maketrans(b"\t\v\f\r", b"    ")
)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty. Unlike strings, bytes can carry invalid UTF-8 to Python."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def normalize_text(text: bytes, translation_table: bytes = PUNCTUATION_TO_SPACE) -> str:
    """NFKC-normalize and lowercase `text`, map separators to spaces with `translation_table`, and collapse whitespace."""
    return b" ".join(
        _normalize_and_lowercase(text).translate(translation_table).split()
    ).decode()


def normalize_lines(texts: list[bytes]) -> list[bytes]:
    """Normalize each line of `texts` like `normalize_text`, returning UTF-8 bytes and avoiding per-word allocations."""
    translated = b"\n".join(
        [b"", *map(_normalize_and_lowercase, texts), b""]
    ).translate(_PUNCTUATION_AND_WHITESPACE_TO_SPACE)
    characters = np.frombuffer(translated, np.uint8)
    is_extra_space = (characters[1:] == ord(" ")) & (
        (characters[:-1] == ord(" ")) | (characters[:-1] == ord("\n"))
    )
    return [
        line.rstrip(b" ")
        for line in characters[1:][~is_extra_space].tobytes().split(b"\n")[:-1]
    ]


def _normalize_and_lowercase(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFKC", text.decode(errors="replace")).lower().encode()
