"""Change detection between a target row and a source row.

``plain`` comparison is SQL ``!=``: a comparison with NULL on either side is
unknown and so counts as no change.  ``null_safe`` comparison treats NULL
against a value as a change and NULL against NULL as equal.  A sentinel
replaces NULL on both sides before a plain comparison (children count -1).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: Column, right: Column, null_safe: bool, sentinel=None) -> Column:
    if sentinel is not None:
        left, right = F.coalesce(left, F.lit(sentinel)), F.coalesce(right, F.lit(sentinel))
    if null_safe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left != right, F.lit(False))


def changed(
    target: str,
    source: str,
    cols: Iterable[str],
    null_safe: bool = False,
    sentinels: Mapping[str, object] | None = None,
) -> Column:
    """True when any listed column differs between the ``target`` and ``source`` aliases.

    Never NULL, so it can be negated safely.
    """
    sentinels = sentinels or {}
    terms = [
        differs(F.col(f"{target}.{c}"), F.col(f"{source}.{c}"), null_safe, sentinels.get(c))
        for c in cols
    ]
    out = F.lit(False)
    for t in terms:
        out = out | t
    return out

