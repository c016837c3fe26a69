"""DataFrame-in, DataFrame-out mining operators."""

from minekit.operators import factorization, itemsets, pairs

__all__ = ["factorization", "itemsets", "pairs"]
