"""Column functions over log lines and message bodies.

All are built-in Spark expressions, evaluated in the JVM under whole-stage
code generation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_system_line(line: Column | str) -> Column:
    """True for upload, join and leave lines."""
    return _col(line).rlike(P.SYSTEM)


def strip_message_id(msg: Column | str) -> Column:
    """Cut from the last ASCII '(' to the end; with no '(', drop the last character."""
    c = _col(msg)
    cut = F.when(c.contains("("), F.length(F.substring_index(c, "(", -1)) + 1).otherwise(1)
    return F.left(c, F.length(c) - cut)


def strip_markup(msg: Column | str) -> Column:
    """Remove inline codes other than faces."""
    c = _col(msg)
    return F.when(c.contains("[CQ:"), F.regexp_replace(c, P.MARKUP, "")).otherwise(c)


def strip_spaces(msg: Column | str) -> Column:
    """Remove every U+0020; tabs and other spaces stay."""
    return F.replace(_col(msg), F.lit(" "), F.lit(""))


def scrub_message(msg: Column | str) -> Column:
    """The three cleaning steps in order: id trailer, markup, spaces."""
    return strip_spaces(strip_markup(strip_message_id(msg)))


def strip_faces(msg: Column | str) -> Column:
    """Remove well-formed face codes ``[CQ:face,id=<digits>]``."""
    c = _col(msg)
    return F.when(c.contains("[CQ:face,id="), F.regexp_replace(c, P.FACE, "")).otherwise(c)


def extract_face_ids(msg: Column | str) -> Column:
    """All face ids of a message in order, repeats kept, as digit strings."""
    return F.regexp_extract_all(_col(msg), F.lit(P.FACE), 1)


def trailing_msg_id(raw: Column | str, spaced: bool = False) -> Column:
    """The signed message id in a trailing ``(<digits>)``, or null."""
    pattern = P.MSG_ID_TRAILER_SPACED if spaced else P.MSG_ID_TRAILER
    c = _col(raw)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).try_cast("bigint"))


def member_no(sender: Column | str) -> Column:
    """The integer in the last ``(<digits>)`` that ends a sender label, or null."""
    c = _col(sender)
    return F.when(c.rlike(P.MEMBER_NO), F.regexp_extract(c, P.MEMBER_NO, 2).try_cast("bigint"))


def last_number(sender: Column | str) -> Column:
    """The integer in the last ``(<digits>)`` of a sender label, wherever it stands, or null."""
    c = _col(sender)
    return F.when(c.rlike(P.LAST_NO), F.regexp_extract(c, P.LAST_NO, 1).try_cast("bigint"))


def member_name(sender: Column | str) -> Column:
    """The sender label before its trailing member number."""
    c = _col(sender)
    return F.when(c.rlike(P.MEMBER_NO), F.regexp_extract(c, P.MEMBER_NO, 1))


def log_time_day(log_time: Column | str) -> Column:
    """The date in characters 2-11 of a bracketed log time, null if not a valid date."""
    return F.try_to_date(F.substring(_col(log_time), 2, 10), "yyyy-MM-dd")


def log_time_utc(log_time: Column | str) -> Column:
    """A bracketed ``[YYYY-MM-DD HH:MM:SS]`` read as a UTC instant, null if malformed."""
    c = _col(log_time)
    return F.when(
        c.rlike(P.LOG_TIME),
        F.try_to_timestamp(F.concat(F.substring(c, 2, 19), F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def trim_space(text: Column | str) -> Column:
    """Trim leading and trailing white space, Unicode spaces included; inner spaces stay."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def keyed_hash(value: Column | str, key: str) -> Column:
    """HMAC-SHA-256 of a text under ``key``, as lowercase hex; null for null."""
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(_col(value), "UTF-8")), 256))), 256)
