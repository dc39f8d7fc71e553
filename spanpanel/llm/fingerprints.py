"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash (one-permutation hashing; Li, Owen and Zhang, 2012). An empty bin copies the first non-empty
bin in its own random probe sequence (optimal densification; Shrivastava, 2017). Only a few
low-order bits per bin are stored, and the estimate is corrected for chance collisions (b-bit
MinHash; Li and König, 2010). Everything runs as one JVM expression per row, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanpanel.functions.names import ColumnOrName, column
from spanpanel.llm.expressions import WORD, evaluate_once, shingle_hashes, text_or_empty

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class MinHasher:
    """Builds fingerprints of ``bins`` values, ``bits`` bits each, from lowercased word shingles.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null, empty and blank
    texts share one fingerprint, distinct from that of any other text. Rows are hashed
    independently, so identical texts have identical fingerprints across DataFrames and runs.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16.")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two, and fill at least 64 bits.")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of the full text, packed into an array of longs."""
        words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(WORD), 0)
        minima = self._bin_minima(shingle_hashes(words, self.shingle_words))
        return evaluate_once(evaluate_once(minima, self._densify), self._pack)

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints, correcting for collisions."""
        low_bit_mask = (
            sum(1 << pos for pos in range(0, 64, self.bits)) if self.bits > 1 else -1
        )

        def count_mismatched_bins(x: Column, y: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(x.bitwiseXOR(y), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(_bitwise_or_all(*shifted).bitwiseAND(low_bit_mask))

        counts = F.zip_with(column(left), column(right), count_mismatched_bins)
        mismatch_rate = (
            F.aggregate(counts, F.lit(0), lambda acc, x: acc + x) / self.bins
        )
        estimate = 1 - mismatch_rate / (1 - 2.0**-self.bits)
        return evaluate_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin.

        Each bin's maximum possible value is added as a sentinel, so every bin has a first entry.
        """
        shift = 64 - (self.bins.bit_length() - 1)
        mask = (1 << shift) - 1
        bin_ids = F.sequence(
            F.lit(-self.bins // 2).cast("long"), F.lit(self.bins // 2 - 1)
        )
        sentinels = F.transform(
            bin_ids, lambda bin_id: F.shiftleft(bin_id, shift).bitwiseOR(mask)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, idx: Column) -> Column:
                previous = F.get(sorted_hashes, idx - 1)
                return (idx == 0) | (
                    F.shiftright(value.bitwiseXOR(previous), shift) != 0
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        minima = evaluate_once(
            F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin
        )
        return F.transform(
            minima, lambda value: F.when(value.bitwiseAND(mask) != mask, value)
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        The sequence depends only on the bin index. It starts with direct hash probes, then falls
        back to ranking all bins by hash, so the search always succeeds. The slower fallback is
        only needed when most bins are empty.
        """

        def fill_empty_bins(filled_bins: Column) -> Column:
            def fill_bin(bin_min: Column, bin_id: Column) -> Column:
                probes = [
                    F.xxhash64(bin_id, F.lit(-attempt))
                    .bitwiseAND(self.bins - 1)
                    .cast("int")
                    for attempt in range(1, _DIRECT_PROBES + 1)
                ]
                ranked = F.transform(
                    filled_bins,
                    lambda i: F.xxhash64(bin_id, i).bitwiseAND(-self.bins).bitwiseOR(i),
                )
                probes.append(F.array_min(ranked).bitwiseAND(self.bins - 1).cast("int"))
                return F.coalesce(bin_min, *(F.get(minima, probe) for probe in probes))

            return F.transform(minima, fill_bin)

        bin_ids = F.transform(
            minima, lambda value, bin_id: F.when(value.isNotNull(), bin_id)
        )
        return evaluate_once(F.array_compact(bin_ids), fill_empty_bins)

    def _pack(self, values: Column) -> Column:
        """Pack values into longs, rehashing with the bin index so copies collide independently."""
        bins_per_long = 64 // self.bits

        def pack_long(start: Column) -> Column:
            def encode_bin(offset: int) -> Column:
                hashed = F.xxhash64(F.get(values, start + offset), start + offset)
                return F.shiftleft(
                    hashed.bitwiseAND(2**self.bits - 1), offset * self.bits
                )

            return _bitwise_or_all(*map(encode_bin, range(bins_per_long)))

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)), pack_long
        )


def with_fingerprints(
    docs: DataFrame, hasher: MinHasher = MinHasher(), text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with the MinHash fingerprint of each row's text."""
    return docs.withColumn("fingerprint", hasher.fingerprint(text))


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = F.transform(
        column(fingerprint), lambda packed: F.lpad(F.hex(packed), 16, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _bitwise_or_all(*values: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), values)
