"""Text cleaning: Unicode white-space stripping and label normalisation.

Spark's one-argument ``trim`` removes only U+0020. Labels arrive padded with tabs and no-break
spaces, so every report strips the full set of Unicode white-space characters instead, using
``trim`` with an explicit character set (a single linear pass, no regular expression).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.isspace() defines it: the ASCII controls TAB..CR,
# the separators U+001C..U+001F, SPACE, NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NOT_SET = "(not set)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Removes leading and trailing Unicode white space; null stays null; case is kept."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Stripped value, with an empty result turned into null."""
    return F.nullif(strip(c), F.lit(""))


def clean_label(c: Column | str, default: str = NOT_SET) -> Column:
    """Stripped label; null or empty becomes ``default``. Case is kept: 'Tents' != 'TENTS'."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def canonical(c: Column | str) -> Column:
    """Stripped and upper-cased with full Unicode case mapping ('ß' becomes 'SS')."""
    return F.upper(strip(c))


def first_word(c: Column | str) -> Column:
    """Part of the stripped text before its first space: null for null, empty for blank."""
    return F.substring_index(strip(c), " ", 1)
