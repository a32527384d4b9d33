"""Column expressions for the log grammar, markup scrubbing and faces."""

from chatlens.functions import patterns
from chatlens.functions.text import (
    extract_face_ids,
    is_system_line,
    log_time_day,
    log_time_utc,
    member_name,
    member_no,
    scrub_message,
    strip_faces,
    strip_markup,
    strip_message_id,
    strip_spaces,
    trailing_msg_id,
)

__all__ = [
    "patterns",
    "extract_face_ids",
    "is_system_line",
    "log_time_day",
    "log_time_utc",
    "member_name",
    "member_no",
    "scrub_message",
    "strip_faces",
    "strip_markup",
    "strip_message_id",
    "strip_spaces",
    "trailing_msg_id",
]
