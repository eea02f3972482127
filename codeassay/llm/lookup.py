"""A hash table and a membership filter for vectorized lookups of 64-bit hashes."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's bitmaps have 2 ** 15 bits each.
_PAGE_BITS = 15


class HashTable:
    """Maps 64-bit keys to rows of values. Duplicate keys keep their first row."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys = pd.Index(np.asarray(keys).view(np.int64))
        is_first = ~keys.duplicated()
        self.keys = keys[is_first]
        self.values = np.asarray(values)[is_first]

    def __len__(self) -> int:
        return len(self.keys)

    def get(self, keys: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        """Return each key's value, or ``default`` (a scalar or per-key array) if it is missing."""
        indices = self.keys.get_indexer(keys.view(np.int64))
        values = (
            self.values[indices]
            if len(self)
            else np.zeros(len(indices), self.values.dtype)
        )
        return np.where(indices >= 0, values, default)


@dataclass(frozen=True)
class KeyFilter:
    """A fixed-size bitmap membership filter, indexed by the top ``bits`` bits of each key.

    There are no false negatives. The false positive rate grows as keys are added.
    """

    bits: int
    marks: np.ndarray

    @classmethod
    def empty(cls, bits: int) -> Self:
        """Create a filter that contains no keys."""
        return cls(bits, np.zeros(1 << max(bits, _PAGE_BITS) >> 3, np.uint8))

    def with_keys(self, df: DataFrame) -> Self:
        """Return a copy with every row's ``key`` added. Collects only bitmaps to the driver."""
        bit_index = F.shiftrightunsigned("key", 64 - self.bits)
        bitmap_agg = F.bitmap_construct_agg(bit_index % (1 << _PAGE_BITS))
        pages = self.marks.reshape(-1, 1 << _PAGE_BITS >> 3).copy()
        for page_index, bitmap in (
            df.groupBy(F.shiftright(bit_index, _PAGE_BITS)).agg(bitmap_agg).collect()
        ):
            pages[page_index] |= np.frombuffer(bitmap, np.uint8)
        return type(self)(self.bits, pages.ravel())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        bit_indices = (keys.view(np.uint64) >> np.uint64(64 - self.bits)).view(np.int64)
        return (
            self.marks.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)
