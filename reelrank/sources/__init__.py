"""Readers for the library's tables and for raw text exports."""
from reelrank.sources.lines import (
    interaction_line_rejects,
    parse_feature_lines,
    parse_interaction_lines,
    parse_rating_lines,
    parse_title_lines,
    read_text_lines,
)
from reelrank.sources.tables import read_table

__all__ = [
    "interaction_line_rejects", "parse_feature_lines",
    "parse_interaction_lines", "parse_rating_lines", "parse_title_lines",
    "read_table", "read_text_lines",
]
