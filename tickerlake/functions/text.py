"""Text conforming expressions for tickers and company ids (CIKs).

All helpers return native Column expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() treats as white space, i.e. what a
# ``str.strip()`` removes: tab, line feed, vertical tab, form feed, carriage
# return, the four information separators U+001C..U+001F, space, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class (Java and RE2 syntax).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

CIK_WIDTH = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs, NBSP, ...).

    ``btrim`` with an explicit character set: no regular expression per row.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def conform_ticker(c) -> Column:
    """Canonical ticker: stripped, upper-cased, every '.' turned into '-'.

    ``' brk.b '`` becomes ``'BRK-B'``; null stays null and blank becomes ''.
    Applying it twice gives the same value.
    """
    return F.translate(F.upper(strip_ws(c)), ".", "-")


def conform_cik(c) -> Column:
    """Ten-character CIK: stripped, then zero-padded on the left.

    Values of ten or more characters are kept as they are (never truncated);
    a leading sign stays in front of the padding; digits are not checked.
    '' gives '0000000000' and '320193' gives '0000320193'.
    """
    s = strip_ws(c)
    signed = s.startswith("-") | s.startswith("+")
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(F.length(s) >= CIK_WIDTH, s)
        .when(signed, F.concat(F.substring(s, 1, 1), F.lpad(F.substring(s, 2, CIK_WIDTH), CIK_WIDTH - 1, "0")))
        .otherwise(F.lpad(s, CIK_WIDTH, "0"))
    )


def conform_cik_or_null(c) -> Column:
    """Like :func:`conform_cik`, but a blank CIK becomes null instead of zeros.

    Used where a CIK is a key: a padded empty value would look like a real id.
    """
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(conform_cik(s))
