"""Readers of the raw line feeds and writers of the text outputs."""

from minekit.sources.lines import (
    parse_basket_lines,
    parse_matrix_lines,
    parse_rating_lines,
    parse_watch_lines,
    read_baskets,
    read_item_sets,
    read_matrix,
    read_ratings,
    rejected_lines,
)
from minekit.sources.sinks import write_itemsets, write_matrix, write_neighbors, write_rmse_trace
from minekit.sources.tables import load_table

__all__ = [
    "load_table",
    "parse_basket_lines",
    "parse_matrix_lines",
    "parse_rating_lines",
    "parse_watch_lines",
    "read_baskets",
    "read_item_sets",
    "read_matrix",
    "read_ratings",
    "rejected_lines",
    "write_itemsets",
    "write_matrix",
    "write_neighbors",
    "write_rmse_trace",
]
