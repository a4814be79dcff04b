"""Text expressions: escaping for HTML, TSV, CSV and shell, percent-encoding, URL pieces,
tokenising and time formatting. Each returns a Column and runs in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_escape(c) -> Column:
    """Escape & < > and double quote, ampersand first."""
    c = _col(c)
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(ent))
    return c


def url_last_segment(c) -> Column:
    """The text after the last '/' of a URL; null for a null or empty URL."""
    c = _col(c)
    return F.when(c.isNotNull() & (c != ""), F.substring_index(c, "/", -1))


def tsv_escape(c) -> Column:
    """Write backslash, tab, newline and carriage return as \\\\, \\t, \\n and \\r."""
    c = _col(c)
    for raw, esc in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def tsv_unescape(c) -> Column:
    """Inverse of ``tsv_escape``; the field ``\\N`` is null.

    Splitting on escaped backslashes first leaves every remaining backslash as the start of a
    one-character escape, so the pieces decode independently and rejoin with one backslash.
    """
    c = _col(c)
    pieces = F.split(c, r"\\\\", -1)
    decoded = F.transform(
        pieces,
        lambda p: F.replace(F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")),
                            F.lit("\\r"), F.lit("\r")))
    return F.when(c == F.lit("\\N"), F.lit(None).cast("string")).otherwise(F.array_join(decoded, "\\"))


def csv_field(c) -> Column:
    """One CSV cell: double-quoted with inner quotes doubled when the value holds a comma,
    quote, backslash, space, tab, CR or LF; bare otherwise; null and empty write nothing."""
    c = F.coalesce(_col(c), F.lit(""))
    needs = c.rlike('[,"\\\\ \t\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def shell_quote(c) -> Column:
    """Wrap in single quotes, writing each inner ' as '\\''."""
    return F.concat(F.lit("'"), F.replace(_col(c), F.lit("'"), F.lit("'\\''")), F.lit("'"))


def percent_encode(c) -> Column:
    """Percent-encode every UTF-8 byte outside A-Z a-z 0-9 - _ . ~ as upper-case %XX.

    ``url_encode`` is form encoding: it writes space as '+', keeps '*' and escapes '~'.
    Those three are corrected afterwards; a literal '+' was already written %2B.
    """
    e = F.url_encode(_col(c))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def percent_decode(c) -> Column:
    """Decode %XX bytes as UTF-8, leaving '+' as '+'; a '%' without two hex digits stays."""
    c = _col(c)
    stray = F.regexp_replace(c, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(F.replace(stray, F.lit("+"), F.lit("%2B"))), c)


def form_decode(c) -> Column:
    """Decode form-encoded text: '+' is a space, %XX a byte of UTF-8; a stray '%' stays."""
    return percent_decode(F.replace(_col(c), F.lit("+"), F.lit(" ")))


# Bytes an archive header value may keep literally: ASCII letters, digits and underscore,
# as upper-case hex pairs (0-9, A-Z, _, a-z).
_HEADER_SAFE_HEX = r"^(3[0-9]|4[1-9A-F]|5[0-9A]|5F|6[1-9A-F]|7[0-9A])$"


def header_value_encode(c) -> Column:
    """Archive header value: vertical tab becomes LF; a value holding any of 0x00-0x1F is sent
    as ``uri(...)`` with every byte other than a letter, digit or '_' as lower-case %xx."""
    v = F.replace(_col(c), F.lit("\u000b"), F.lit("\n"))
    pairs = F.regexp_extract_all(F.hex(F.encode(v, "UTF-8")), F.lit("(..)"), 1)
    encoded = F.array_join(F.transform(
        pairs,
        lambda h: F.when(h.rlike(_HEADER_SAFE_HEX), F.decode(F.unhex(h), "US-ASCII"))
        .otherwise(F.concat(F.lit("%"), F.lower(h)))), "")
    return F.when(v.rlike("[\\x00-\\x1f]"), F.concat(F.lit("uri("), encoded, F.lit(")"))).otherwise(v)


def tokens(c) -> Column:
    """Lower-cased words: split at every run of characters that are not letters or digits."""
    parts = F.split(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+", -1)
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def seeded_md5(seed: str, c) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of seed + text: a repeatable shuffle key."""
    return F.md5(F.encode(F.concat(F.lit(seed), _col(c)), "UTF-8"))


def format_utc(c, pattern: str) -> Column:
    """Format a timestamp as UTC wall time whatever the session time zone."""
    ntz = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))
    return F.date_format(ntz, pattern)


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))
