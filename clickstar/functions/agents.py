"""User-agent families from ordered pattern rules.

A rule is a regular expression (the syntax Java and RE2 share) and a family
name.  Rules are tried in order and the first pattern found anywhere in the
user agent, case-sensitively, names the family; no match or a null agent
gives ``Other``.  The rules compile to one native ``CASE WHEN ... RLIKE``
expression, so labelling runs inside whole-stage code generation with no
Python on the data path and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FAMILY = "Other"

# Rules per CASE expression; longer lists become a coalesce of several chains
# so that generated methods stay below the JVM's size limits.
_CHAIN = 200


def family_column(
    rules: Sequence[tuple[str, str]], user_agent: Column, default: str = DEFAULT_FAMILY
) -> Column:
    """Family of ``user_agent`` under ``rules`` (pattern, family), first match wins."""
    chains: list[Column] = []
    for start in range(0, len(rules), _CHAIN):
        chain = None
        for pattern, family in rules[start : start + _CHAIN]:
            cond = user_agent.rlike(pattern)
            chain = F.when(cond, F.lit(family)) if chain is None else chain.when(cond, F.lit(family))
        chains.append(chain)
    if not chains:
        return F.lit(default)
    return F.coalesce(*chains, F.lit(default))


def load_rules(rules: DataFrame, kind: str) -> list[tuple[str, str]]:
    """Ordered (pattern, family) pairs of one kind from a rule table.

    The table has columns rule_no, kind, pattern and family; rules are ordered
    by ascending rule_no.  Rule tables are configuration written by people, so
    they fit the driver whatever the amount of data.
    """
    selected = (
        rules.filter(F.col("kind") == F.lit(kind))
        .select("rule_no", "pattern", "family")
        .collect()
    )
    selected.sort(key=lambda r: r["rule_no"])
    return [(r["pattern"], r["family"]) for r in selected]
