"""Expressions that split adjacency-list text into a node and its out-links.

A line is ``node target target ...``.  Only the separator splits (by default
a single space); empty tokens are kept, so a doubled or trailing space yields
an out-link ``""`` and a blank line is the node ``""`` with no out-links.
Tabs and carriage returns are ordinary characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(line: Column, sep: str = " ") -> Column:
    """All tokens of a line, empty ones included (``split`` with no limit)."""
    return F.split(line, re.escape(sep), -1)


def line_node(line: Column, sep: str = " ") -> Column:
    """The first token: the node the line describes.  It is cut off without
    splitting the line, as Spark takes it anew for each link that it lists."""
    return F.substring_index(line, sep, 1)


def line_out_links(line: Column, sep: str = " ") -> Column:
    """The tokens after the first, in line order."""
    tokens = line_tokens(line, sep)
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
