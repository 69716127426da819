"""Text matching the way the source systems compare labels.

Source labels arrive with case variants and trailing blanks. The warehouse
compares them case-insensitively and ignores trailing spaces (but not leading
or inner ones), and a NULL never matches anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(col: Column | str) -> Column:
    """Lower-case the text and drop trailing spaces; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def is_one_of(col: Column | str, *values: str) -> Column:
    """True when the text matches one of ``values`` ignoring case and trailing spaces."""
    wanted = [v.lower().rstrip(" ") for v in values]
    n = norm(col)
    return n == wanted[0] if len(wanted) == 1 else n.isin(wanted)


def ends_with(col: Column | str, suffix: str) -> Column:
    """Suffix test under the same matching rules."""
    return norm(col).endswith(suffix.lower())


def canonical(col: Column | str, spellings: list[str]) -> Column:
    """Replace a value by its listed spelling when it matches one, else keep it unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for s in spellings:
        cond = norm(c) == s.lower().rstrip(" ")
        out = F.when(cond, F.lit(s)) if out is None else out.when(cond, F.lit(s))
    return out.otherwise(c)
