"""Re-export the Bloom filter that the corpus operators use to prune rows before a shuffle."""

from halfstar.operators.bloom import FILTER_BYTES, may_match

__all__ = ["FILTER_BYTES", "may_match"]
