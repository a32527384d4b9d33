"""The log grammar and inline-markup patterns, in Java regex syntax.

A recognised line starts with ``[<date> <time>] [INFO]: ``; the text after
that prefix decides its kind. ``(?U)`` makes ``\\S`` and ``\\w`` Unicode-aware
and ``(?s)`` lets ``.`` match any character, line separators included.
"""

# Prefix of every INFO record: bracketed date and time, then the level.
PREFIX = r"^(\[\S+ \S+\]) \[INFO\]: "

# System events the cleaning drops: file upload, member joins, member leaves. A
# line that ends where the name should follow is none.
UPLOAD = r"(?sU)" + PREFIX + r"群 (\S+) 内 (.+) 上传了文件: (.+)"
JOIN = r"(?sU)" + PREFIX + r"新成员 (\S+) 进入了群 (.+)"
LEAVE = r"(?sU)" + PREFIX + r"成员 (\S+) 离开了群 (.+)"
SYSTEM = r"(?sU)" + PREFIX + r"(?:群 \S+ 内 .+ 上传了文件: |新成员 \S+ 进入了群 |成员 \S+ 离开了群 )."

# Message headers: sent by the bot (sender 'self') and received (greedy sender).
SENT = r"(?sU)" + PREFIX + r"发送群 (\S+) 的消息: (.+)"
RECEIVED = r"(?sU)" + PREFIX + r"收到群 (\S+) 内 (.+) 的消息: (.+)"

# The same lines, found from the left without the rest of a long message.
SENT_TEST = r"(?sU)" + PREFIX + r"发送群 \S+ 的消息: ."
RECEIVED_TEST = r"(?sU)" + PREFIX + r"收到群 \S+ 内 .+? 的消息: ."

# A header line of either kind, as a prefix test.
HEADER_START = r"(?sU)^\[\S+ \S+\] \[INFO\]: (?:发送群 |收到群 )"

# The opening of a record of any level: bracketed date and time, and the level.
ENTRY = r"(?U)^(\[\S+ \S+\]) \[([A-Z]+)\]: "

# Any line opening with a bracketed prefix and then a bracketed level other than INFO.
OTHER_LEVEL = r"(?s)^\[[^\]]*\] \[(?!INFO\])[^\]]+\]"

# Inline codes removed by the cleaning: any [CQ:type,params] whose type is not
# face, with params drawn from word characters and this punctuation:
# ! " # $ % & ' ( ) * + , - . / : < = > ? @ \ ^ _ | … ￥ ‘ ’ “ ” ！ ？ 《 》 、 ：
MARKUP = r"\[CQ:(?!face,)[\p{L}\p{N}_]+,[\p{L}\p{N}_!-/:<-@\\^|…￥‘’“”！？《》、：]+\]"

# A well-formed emoticon code; the id is ASCII digits.
FACE = r"\[CQ:face,id=([0-9]+)\]"

# Any inline code, with or without params; the type is group 1.
ANY_CODE = r"\[CQ:([\p{L}\p{N}_]+)(?:\]|,[^\]]*\])"

# Reply and mention codes.
REPLY = r"\[CQ:reply,id=(-?[0-9]+)\]"
MENTION = r"\[CQ:at,qq=([0-9]+)(?:,[^\]]*)?\]"

# The signed message id at the very end of a stitched body.
MSG_ID_TRAILER = r"\((-?[0-9]+)\)\z"
MSG_ID_TRAILER_SPACED = r" \((-?[0-9]+)\)\z"

# The member number in a sender label: digits in its last parenthesis.
MEMBER_NO = r"(?s)^(.*)\(([0-9]+)\)\z"

# The last number in parentheses anywhere in a sender label.
LAST_NO = r"(?s)^.*\(([0-9]+)\)"

# Segmentation atoms, in priority order: one Han character; a run of Latin
# letters and ASCII digits; one white-space character; a run of anything else.
# The common Han characters stand first, as a range is quicker to test than a script.
COMMON_HAN = r"[\u4e00-\u9fa5]"
ATOM = (
    COMMON_HAN + r"|\p{IsHan}|[\p{IsLatin}0-9]+|[\t\n\r\p{Z}]"
    r"|[^\p{IsHan}\p{IsLatin}0-9\t\n\r\p{Z}]+"
)

# A bracketed log time of the documented shape.
LOG_TIME = r"^\[(\d{4}-\d{2}-\d{2}) (\d{2}):(\d{2}):(\d{2})\]$"
