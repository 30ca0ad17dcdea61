"""Bit-packed caching of examples, so that multi-pass jobs read their input only once.

Spark scans and caches value by value, so both are slow for rows of 54 features. This module packs a row's features
into bit fields in four 64-bit words. A row with a value that doesn't fit its field keeps its original array, so the
encoding is lossless.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from coppice.schema import FEATURES, FLAGS
from coppice.session import WIDE_PASS_SETTINGS, cached, with_settings

_WORD_BITS, _MEASURE_BITS = 64, 20

# Packed words gain nothing from Spark's cache compression, and trying its encodings on every value is slow.
_CACHE_BUILD_SETTINGS = {
    **WIDE_PASS_SETTINGS,
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class _BitField(NamedTuple):
    """A field of width ``bits`` at bit ``start`` of ``word``, storing a feature's offset from the minimum ``least``."""

    feature: str
    word: str
    start: int
    bits: int
    least: int

    @property
    def _distance(self) -> str:
        return (
            f"{self.feature} + {-self.least}L"
            if self.least
            else f"bigint({self.feature})"
        )

    @property
    def written(self) -> str:
        return f"shiftleft({self._distance}, {self.start})"

    @property
    def overflow(self) -> str:
        return f"shiftright({self._distance}, {self.bits})"

    @property
    def read(self) -> str:
        offset_sql = f"int(shiftright({self.word}, {self.start}) & {2**self.bits - 1})"
        return f"{offset_sql} - {-self.least}" if self.least else offset_sql


def _fields() -> Iterator[_BitField]:
    word_index, start_bit = 0, 0
    for feature_index, name in enumerate(FEATURES):
        bit_width, min_value = (
            (1, 0) if name in FLAGS else (_MEASURE_BITS, -(2 ** (_MEASURE_BITS - 1)))
        )
        if start_bit + bit_width > _WORD_BITS:
            word_index, start_bit = word_index + 1, 0
        yield _BitField(
            f"features[{feature_index}]",
            f"word_{word_index}",
            start_bit,
            bit_width,
            min_value,
        )
        start_bit += bit_width


@contextmanager
def held_compactly(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield the same 54-feature examples, computed once and cached in bit-packed form until the context exits."""
    fields = list(_fields())
    packed_words = [
        expr(
            f"coalesce({' | '.join(field.written for field in word_fields)}, 0) AS {word}"
        )
        for word, word_fields in groupby(fields, attrgetter("word"))
    ]
    needs_fallback = expr(
        f"({' | '.join(field.overflow for field in fields)}) IS DISTINCT FROM 0"
    )
    packed_examples = examples.select("*", *packed_words).withColumn(
        "features", when(needs_fallback, col("features"))
    )
    unpacked_features = expr(
        f"coalesce(features, array({', '.join(field.read for field in fields)}))"
    )
    with ExitStack() as stack:
        with with_settings(examples.sparkSession, _CACHE_BUILD_SETTINGS):
            stack.enter_context(cached(packed_examples)).count()
        yield packed_examples.withColumn("features", unpacked_features).select(
            examples.columns
        )
