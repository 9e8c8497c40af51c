"""String cleaning for dimension labels and sign-in names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: ASCII white space, every Unicode space
# separator (no-break and ideographic spaces included), line and paragraph
# separators, and the remaining C0/C1 white-space controls.
_EDGE_SPACE = r"^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$"


def clean_text(c: Column | str) -> Column:
    """Trim white space at both ends, Unicode spaces included; blank becomes NULL.

    Case, accents and inner spaces are kept.
    """
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, _EDGE_SPACE, "")
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def name_key(c: Column | str) -> Column:
    """A comparison key for names that ignore case and surrounding space."""
    return F.lower(clean_text(c))
