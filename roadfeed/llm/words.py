"""Text columns handed to Python in Arrow batches, as UTF-8 bytes, and their words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_ALNUM = bytes(b if b in _KEPT or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_ALNUM).split()


def per_text(kind: DataType, load: Callable[[], Callable[[bytes], Any]]) -> Callable[[Column], Column]:
    """A column function that maps each text's UTF-8 bytes to a value of ``kind``.

    ``load`` runs once per task and returns the function applied to each text.
    A null text counts as empty.
    """
    @arrow_udf(kind)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each, arrow = load(), to_arrow_type(kind)
        for batch in batches:
            yield pa.array((each(text.as_py()) for text in batch), arrow)

    return lambda text: apply(F.coalesce(text, F.lit("")).cast("binary"))
