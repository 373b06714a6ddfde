"""Ordered keyword rules that put an incident description in a category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.functions.common import ColumnOrName, col

# The six incident categories, in the order the classifier is asked to use.
CATEGORIES = ("Collision", "Disabled Vehicle", "Roadwork", "Debris", "Weather Event", "Other")
DEFAULT_CATEGORY = "Other"

# Ordered rules: the first category whose word occurs anywhere in the
# lower-cased description wins.  Plain substrings, so "police" hits "ice".
KEYWORD_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Collision", ("collision", "crash")),
    ("Disabled Vehicle", ("disabled", "stalled")),
    ("Roadwork", ("roadwork", "construction")),
    ("Debris", ("debris",)),
    ("Weather Event", ("weather", "ice", "snow", "fog")),
)


def keyword_category(
    text: ColumnOrName,
    rules: Sequence[tuple[str, Sequence[str]]] = KEYWORD_RULES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Category of the first rule with a word inside ``lower(text)``.

    NULL and empty text fall through to ``default``.  Runs as one native
    CASE expression, so it stays inside whole-stage code generation.
    """
    lowered = F.lower(col(text))
    expr = None
    for label, words in rules:
        hit = None
        for w in words:
            test = lowered.contains(w.lower())
            hit = test if hit is None else (hit | test)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def known_category(label: ColumnOrName, labels: Sequence[str] = CATEGORIES, default: str = DEFAULT_CATEGORY) -> Column:
    """Keep a label from ``labels``; anything else (including NULL) becomes ``default``."""
    c = col(label)
    return F.when(c.isin(list(labels)), c).otherwise(F.lit(default))
