"""A plain-Python statement of the ingest rules, row by row, for tests.

It is deliberately simple and slow: parse each payload with the standard
``json`` module, apply the routing rules literally, and return the rows each
route should produce. The Spark jobs must agree with it.
"""

from __future__ import annotations

import datetime as dt
import json
import re

MESSAGE_KEYS = [
    "senderAppType",
    "courierId",
    "fromId",
    "toId",
    "chatStartedByMessage",
    "orderId",
    "orderStage",
    "customerId",
    "messageSentTime",
]
ID_KEYS = {"courierId", "fromId", "toId", "orderId", "customerId"}
DEFAULTS = {"senderAppType": "N/A", "orderStage": "N/A", "chatStartedByMessage": False}
WS = " \t\r\n"
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\Z")
INT = re.compile(r"^\s*[+-]?\d+\s*$")


class Bad(Exception):
    pass


def _first_wins(pairs):
    out = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


def _reject_constant(name):
    raise ValueError(name)


def _loads(text):
    return json.loads(text, object_pairs_hook=_first_wins, parse_constant=_reject_constant)


def parse(payload):
    """('object', dict) | ('not_object', None) | ('malformed', None)."""
    if payload is None:
        return "malformed", None
    t = payload.strip(WS)
    try:
        v = _loads(t)
        return ("object", v) if isinstance(v, dict) else ("not_object", None)
    except ValueError:
        pass
    if t.endswith(","):
        try:
            v = _loads(t[:-1].strip(WS))
            if isinstance(v, dict):
                return "object", v
        except ValueError:
            pass
    return "malformed", None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _to_id(v):
    if isinstance(v, bool) or isinstance(v, float):
        raise Bad()
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INT.match(v):
        n = int(v)
    else:
        raise Bad()
    if not -(2**63) <= n < 2**63:
        raise Bad()
    return n


def _to_flag(v):
    if isinstance(v, bool):
        return v
    if v == "true":
        return True
    if v == "false":
        return False
    raise Bad()


def _to_time(v):
    if not isinstance(v, str) or not ISO.match(v):
        raise Bad()
    s = v.replace("Z", "+00:00")
    head, _, rest = s.partition(".")
    if rest:
        frac = re.match(r"\d+", rest).group(0)
        s = head + "." + (frac + "000000")[:6] + rest[len(frac):]
    return dt.datetime.fromisoformat(s).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _convert(key, v):
    if v is None:
        return None
    if key in ID_KEYS:
        return _to_id(v)
    if key == "chatStartedByMessage":
        return _to_flag(v)
    if key == "messageSentTime":
        return _to_time(v)
    return _text(v)


def route(payload):
    """(outcome, message_row | None, order_row | None, reasons)."""
    status, obj = parse(payload)
    if status != "object":
        return status, None, None, [status]
    reasons = []
    message = order = None
    if obj.get("orderId") is not None and obj.get("customerId") is not None:
        try:
            message = tuple(
                _convert(k, obj[k]) if k in obj else DEFAULTS.get(k) for k in MESSAGE_KEYS
            )
        except Bad:
            reasons.append("message_type_error")
    city = obj["cityCode"] if "cityCode" in obj else "N/A"
    if obj.get("orderId") is not None and city != "N/A":
        try:
            order = (_text(city), _to_id(obj["orderId"]))
        except Bad:
            reasons.append("order_type_error")
    if reasons:
        outcome = "type_error"
    elif message and order:
        outcome = "both"
    elif message:
        outcome = "message"
    elif order:
        outcome = "order"
    else:
        outcome = "ignored"
    return outcome, message, order, reasons
