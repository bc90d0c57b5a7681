"""Prefix filtering bounds for Jaccard similarity, in exact integer arithmetic.

When all sets are sorted in the same global order, two similar sets share a token in their prefixes. A token's
``rest`` is its suffix length: the number of tokens from it to the end of its set (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


class JaccardBound:
    """Size and overlap bounds implied by a Jaccard similarity of at least ``threshold``."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("A similarity threshold lies above 0 and is at most 1")
        self.threshold = threshold
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of tokens that a set shares with any similar set."""
        return F.call_function(
            "div", size.cast("long") * self._part + self._whole - 1, F.lit(self._whole)
        )

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length: any subset of this many tokens overlaps every similar set."""
        return (size - self.least_overlap(size) + 1).cast("int")

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with ``overlap`` common tokens meet the threshold."""
        return (
            overlap.cast("long") * (self._part + self._whole)
            >= (size.cast("long") + other_size) * self._part
        )

    def largest_partner(self, size: Column, suffix_length: Column) -> Column:
        """Return the maximum size of a similar set, given this set's ``suffix_length`` at the first common token.

        Checking this bound in both directions applies the positional filter. It also covers the length filter, since
        a suffix is never longer than its set.
        """
        max_total_size = F.call_function(
            "div",
            suffix_length.cast("long") * (self._part + self._whole),
            F.lit(self._part),
        )
        return max_total_size - size

    def may_match(self, left: str, right: str) -> Column:
        """Apply the length and positional filters to two structs or table aliases with a token's ``size`` and ``rest``.

        Similar sets always pass at their first common token.
        """
        sizes = F.col(f"{left}.size"), F.col(f"{right}.size")
        length_filter = self.suffices(F.least(*sizes), *sizes)
        return length_filter & self.suffices(
            F.least(f"{left}.rest", f"{right}.rest"), *sizes
        )

    def similar(self, tokens: Column, other_tokens: Column) -> Column:
        """Check whether two arrays of distinct tokens meet the similarity threshold."""
        return self.suffices(
            F.size(F.array_intersect(tokens, other_tokens)),
            F.size(tokens),
            F.size(other_tokens),
        )
