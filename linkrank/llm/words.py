"""Word splitting shared by the corpus operators.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  ``bytes.split`` splits at just
these six, and ``bytes.lower`` changes A-Z only, so both run in C on the UTF-8
form and leave every other character alone.  So do Arrow's ASCII functions, on
whole columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for null."""
    return text.encode("utf-8").split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8").lower().split() if text else []


def split_texts(texts: list[str | None], lower: bool = False) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, one after the other, and how many each text has; none for null.

    With ``lower``, A-Z are in lower case.
    """
    column = pc.fill_null(pa.array(texts, pa.string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(column) if lower else column)
    found = lists.flatten()
    real = pc.not_equal(pc.binary_length(found), 0)  # white space at either end of a text gives an empty word there
    before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    return found.filter(real), np.diff(before[lists.offsets.to_numpy()])


def as_bytes(found: pa.StringArray) -> list[bytes]:
    """The words of an Arrow column in UTF-8."""
    return found.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
