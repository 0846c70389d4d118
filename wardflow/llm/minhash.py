"""Compact document fingerprints using one-permutation MinHash, built only from SQL expressions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Each empty bin is filled from the first non-empty bin in its own
random probe sequence (optimal densification; Shrivastava, 2017). Only a few low-order bits of each
bin are stored (b-bit MinHash; Li and König, 2010). Fingerprints are computed per row, so no
shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    expr,
    get,
    greatest,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardflow.llm.text import evaluate_once, shingle_hashes, words

# Random probes per empty bin before falling back to all bins in a bin-specific order. This is
# equivalent to unlimited probing, but takes bounded time even if only one bin is filled.
DIRECT_PROBES = 8


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of `bins * bits` bits from a text's lowercased word shingles."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 64
            or self.bins.bit_count() != 1
        ):
            raise ValueError(
                "Need 1, 2, 4, 8 or 16 bits, and a power of two from 64 as bins"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text, packed into a non-null array of longs.

        A text shorter than `shingle_words` is treated as a single shingle. Null and blank texts
        share one fingerprint, which is dissimilar to all others.
        """
        hashes = shingle_hashes(words(lower(text)), self.shingle_words)
        return evaluate_once(
            evaluate_once(self._bin_minima(hashes), self._densify), self._pack
        )

    def add_fingerprints(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add each row's fingerprint as `output_col`, overwriting any column with that name.

        Duplicate rows and other columns are preserved, and empty input gives empty output.
        """
        return docs.withColumn(output_col, self.fingerprint(col(text_col)))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        The estimate is corrected for unrelated bins matching with probability `1 / 2 ** bits`.
        """
        lsb_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(x: Column, y: Column) -> Column:
            shifted = (
                shiftrightunsigned(x.bitwiseXOR(y), shift) for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lsb_mask)
            )

        mismatch_count = aggregate(
            zip_with(left, right, count_mismatches), lit(0), _add
        )
        collision_prob = 0.5**self.bits
        return greatest(
            1 - mismatch_count / (self.bins * (1 - collision_prob)), lit(0.0)
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin.

        Each bin's upper bound is sorted with the hashes as a sentinel, so a bin's minimum
        immediately follows the previous bin's sentinel.
        """
        width = (1 << 64) // self.bins
        sentinels = ", ".join(
            f"{end}L" for end in range(width - 1 - (1 << 63), 1 << 63, width)
        )

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(width - 1) == width - 1

        def get_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered, lambda _, i: (i == 0) | is_sentinel(get(ordered, i - 1))
            )

        minima = evaluate_once(
            sort_array(concat(hashes, expr(f"array({sentinels})"))), get_first_per_bin
        )
        return transform(minima, lambda value: when(~is_sentinel(value), value))

    def _densify(self, minima: Column) -> Column:
        def fill_bin(empty_bin: Column, filled_bins: Column) -> Column:
            probes = [
                get(
                    minima,
                    F.hash(empty_bin * DIRECT_PROBES + attempt).bitwiseAND(
                        self.bins - 1
                    ),
                )
                for attempt in range(DIRECT_PROBES)
            ]
            # The high bits rank the filled bins for this empty bin. The low bits hold their index.
            sort_keys = transform(
                filled_bins,
                lambda i: F.hash(empty_bin, i).bitwiseAND(-self.bins).bitwiseOR(i),
            )
            fallback = get(minima, array_min(sort_keys).bitwiseAND(self.bins - 1))
            # Rehash with the empty bin's index to keep collisions in the stored bits independent.
            return xxhash64(empty_bin, coalesce(*probes, fallback))

        bin_indices = transform(minima, lambda value, i: when(value.isNotNull(), i))
        return evaluate_once(
            array_compact(bin_indices),
            lambda filled_bins: transform(
                minima, lambda x, i: coalesce(x, fill_bin(i, filled_bins))
            ),
        )

    def _pack(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits
        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_long)),
            lambda start: aggregate(
                F.slice(values, start, bins_per_long),
                lit(0).cast("long"),
                lambda packed, value: shiftleft(packed, self.bits).bitwiseOR(
                    value.bitwiseAND((1 << self.bits) - 1)
                ),
            ),
        )


def _add(total: Column, value: Column) -> Column:
    return total + value
