"""UTC time expressions for ISO-8601 extraction timestamps.

Producers send ``extracted_at`` as text with ``Z`` or a ``+hh:mm``/``-hh:mm``
offset and an optional fraction of up to six digits.  The helpers below parse
that text into a zoneless timestamp holding the UTC wall-clock time and render
it back in one canonical form.  They never depend on the session time zone:
the offset is applied explicitly, so every executor gets the same answer.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, time, optional fraction (1-6 digits) and a mandatory offset.
ISO_INSTANT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|([+-])(\d{2}):(\d{2}))$"
)

PARTITION_PREFIX = "ingestion_date="


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _zulu(text: Column) -> Column:
    return F.right(text, F.lit(1)) == "Z"


def _fraction(text: Column) -> Column:
    """Fraction digits ('' when absent), sliced between the seconds and the offset."""
    offset_len = F.when(_zulu(text), F.lit(1)).otherwise(F.lit(6))
    frac_len = F.length(text) - F.lit(20) - offset_len
    return F.when(F.substring(text, 20, 1) == ".", F.substr(text, F.lit(21), frac_len)).otherwise(F.lit(""))


def _micros(text: Column) -> Column:
    frac = _fraction(text)
    return F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0").try_cast("int"))


def utc_instant(c) -> Column:
    """Parse ISO text into a TIMESTAMP_NTZ holding the UTC wall-clock time.

    Null when the text is null, empty, malformed, has no offset, or names an
    impossible date or time (Feb 30, hour 24, second 60, offsets of 24 hours).
    The text is matched against the pattern once; the fixed-width fields are
    then sliced by position, which keeps the per-row cost to one regex match.
    """
    text = _col(c)
    ok = text.rlike(ISO_INSTANT_PATTERN)
    year, month, day = _int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2)
    hour, minute, second = _int(text, 12, 2), _int(text, 15, 2), _int(text, 18, 2)
    offset = F.right(text, F.lit(6))
    zulu = _zulu(text)
    off_h, off_m = _int(offset, 2, 2), _int(offset, 5, 2)
    seconds = ((second * 1000000 + _micros(text)) / F.lit(1000000)).cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    valid = ok & (second < 60) & (year >= 1) & (zulu | ((off_h < 24) & (off_m < 60)))
    return F.when(valid, F.timestamp_add("MINUTE", -_offset_minutes(text), local))


def _offset_minutes(text: Column) -> Column:
    offset = F.right(text, F.lit(6))
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(_zulu(text), F.lit(0)).otherwise(sign * (_int(offset, 2, 2) * 60 + _int(offset, 5, 2)))


def utc_text(c) -> Column:
    """Canonical UTC text: 'YYYY-MM-DDTHH:MM:SS+00:00'.

    Six fraction digits appear before the offset only when the fraction is
    non-zero.  '2026-04-21T01:00:00.12+02:00' gives
    '2026-04-20T23:00:00.120000+00:00'.  Null when :func:`utc_instant` is null
    (``concat`` propagates it, so the parse is referenced, and evaluated, once).
    """
    text = _col(c)
    micros = _micros(text)
    frac = F.when(micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(_seconds_text(utc_instant(text)), frac, F.lit("+00:00"))


def _seconds_text(instant: Column) -> Column:
    """A TIMESTAMP_NTZ down to seconds; date_format would convert it through the session time zone."""
    return F.translate(F.left(instant.cast("string"), F.lit(19)), " ", "T")


def utc_date(c) -> Column:
    """UTC calendar date of the instant named by ISO text."""
    return F.to_date(utc_instant(c))


def render_utc(ts) -> Column:
    """Render a TIMESTAMP_NTZ holding UTC time in the canonical text form."""
    t = _col(ts)
    base = _seconds_text(t)
    frac_text = F.date_format(t, "SSSSSS")
    return F.concat(base, F.when(frac_text != "000000", F.concat(F.lit("."), frac_text)).otherwise(F.lit("")), F.lit("+00:00"))


def partition_label(date_col, prefix: str = PARTITION_PREFIX) -> Column:
    """Folder label of a daily partition, e.g. 'ingestion_date=2026-04-21'."""
    return F.concat(F.lit(prefix), F.date_format(_col(date_col), "yyyy-MM-dd"))
