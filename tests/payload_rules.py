"""A plain-Python statement of the payload parsing rules, used to check the Spark parser.

Rules: the value is UTF-8 JSON; field names match exactly; unknown fields are ignored; JSON
null gives NULL. Text fields take any JSON value (non-strings as their JSON text). Integer
fields take whole JSON numbers within 32 bits. The decimal field takes numbers or numeric
text rounded half up to a whole number, failing beyond 10 digits. A failing field is NULL
and marks the message corrupt. Input that is not a JSON object gives all-NULL fields and
corrupt; NULL or empty input gives no payload and is not corrupt.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = [("review_id", "str"), ("author_name", "str"), ("review_text", "str"),
          ("review_rating", "int"), ("review_likes", "int"),
          ("author_app_version", "dec"), ("review_timestamp", "str")]
_NUMERIC_TEXT = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_FAIL = object()


def load_object(text: str):
    """The parsed JSON object, or None when the text is not one (single quotes allowed)."""
    for candidate in (text, text.replace("'", '"')):
        try:
            value = json.loads(candidate)
        except ValueError:
            continue
        return value if isinstance(value, dict) else None
    return None


def _convert(value, kind):
    if value is None:
        return None
    if kind == "str":
        if isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    if kind == "int":
        if isinstance(value, bool) or not isinstance(value, int):
            return _FAIL
        return value if -2**31 <= value < 2**31 else _FAIL
    if isinstance(value, bool):
        return _FAIL
    if isinstance(value, (int, float)):
        number = Decimal(str(value))
    elif isinstance(value, str) and _NUMERIC_TEXT.match(value):
        number = Decimal(value)
    else:
        return _FAIL
    try:
        whole = number.quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return _FAIL
    return whole if abs(whole) < Decimal(10) ** 10 else _FAIL


def parse_value(raw: bytes | None):
    """(payload as a tuple or None, corrupt, status) for one message value."""
    if raw is None:
        return None, False, "tombstone"
    if len(raw) == 0:
        return None, False, "empty"
    obj = load_object(raw.decode("utf-8"))
    if obj is None:
        return tuple(None for _ in FIELDS), True, "not_object"
    out, corrupt = [], False
    for name, kind in FIELDS:
        value = _convert(obj.get(name), kind)
        if value is _FAIL:
            corrupt, value = True, None
        out.append(value)
    return tuple(out), corrupt, "type_error" if corrupt else "clean"


def field_failures(raw: bytes | None) -> dict[str, bool]:
    obj = load_object(raw.decode("utf-8")) if raw else None
    if obj is None:
        return {}
    return {name: obj.get(name) is not None and _convert(obj.get(name), kind) is _FAIL
            for name, kind in FIELDS}


# Characters with the Unicode White_Space property.
_WHITE_SPACE = ("\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
                + "".join(chr(c) for c in range(0x2000, 0x200B))
                + "\u2028\u2029\u202f\u205f\u3000")


def review_time(text):
    """The UTC datetime a review-time text stands for, or None when it is not readable."""
    if text is None:
        return None
    s = text.strip(_WHITE_SPACE)
    layouts = [(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
               (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}", "%Y-%m-%d %H:%M:%S.%f"),
               (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ")]
    for pattern, layout in layouts:
        if re.fullmatch(pattern, s):
            try:
                return datetime.strptime(s, layout).replace(tzinfo=timezone.utc)
            except ValueError:
                return None
    if re.fullmatch(r"\d{12,13}", s):
        return datetime.fromtimestamp(int(s) / 1000, tz=timezone.utc)
    return None
