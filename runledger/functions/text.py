"""Column expressions for text handling shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by stripping: space, tab, carriage return, line feed.
WHITE_SPACE = " \t\r\n"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def non_empty(col: Column | str) -> Column:
    """True for a non-NULL, non-empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")


def file_name_of(col: Column | str) -> Column:
    """Text after the last '/' of a path."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", -1)


# Archive host prefixes stripped from read file paths by default.
DEFAULT_PREFIXES = ("ftp.seqarchive.example/vol1/", "ftp.hub-private.example/vol1/")


def strip_prefixes(col: Column | str, prefixes=DEFAULT_PREFIXES) -> Column:
    """Remove every occurrence of each archive host prefix."""
    c = F.col(col) if isinstance(col, str) else col
    for prefix in prefixes:
        c = F.replace(c, F.lit(prefix), F.lit(""))
    return c


# Sequencer names by platform, tested case-insensitively in this order; the
# first platform text contained in the instrument platform wins.
SEQUENCERS = [
    ("illumina", "Illumina"),
    ("454", "LS454"),
    ("solid", "ABI SOLiD"),
    ("torrent", "Ion Torrent"),
]


def sequencer_of(platform: Column | str) -> Column:
    """Sequencer name derived from an instrument platform, NULL when unknown."""
    p = F.lower(F.col(platform) if isinstance(platform, str) else platform)
    expr = None
    for needle, name in SEQUENCERS:
        cond = p.contains(needle)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def xml_escape(col: Column | str) -> Column:
    """Escape text for use inside an XML attribute or element."""
    c = F.col(col) if isinstance(col, str) else col
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def utc_clock(time) -> Column:
    """The UTC wall-clock time of ``time``, whatever the session's time zone."""
    return F.to_utc_timestamp(F.lit(time).cast("timestamp"), F.current_timezone()).cast("timestamp_ntz")


def utc_text(now, pattern: str) -> Column:
    """``now`` as text in UTC, whatever the session's time zone."""
    return F.date_format(utc_clock(now), pattern)
