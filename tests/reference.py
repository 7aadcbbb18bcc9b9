"""Plain-Python statements of what the text and reply functions compute, used
as brute-force oracles in the tests."""

from __future__ import annotations

import json
import re

LINE_BREAKS = "\n\r\x0b\x0c\x1c\x1d\x1e\x85  "


def drop_blank_lines(text):
    if text is None:
        return None
    return "\n".join(line for line in text.splitlines() if line.strip())


def concat_lines(text):
    if text is None:
        return None
    return text.replace("\r", "").replace("\n", "")


def clean_reply(reply):
    if reply is None:
        return None
    s = reply.strip()
    if s.startswith("```"):
        s = s[3:]
        if s[:4].lower() == "json":
            s = s[4:]
    if s.endswith("```"):
        s = s[:-3]
    return s.strip()


class _Raw(str):
    """A JSON number kept as its text."""


def _reject(_):
    raise ValueError("non-standard constant")


def _text(v):
    if isinstance(v, _Raw):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_text(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _text(x) for k, x in v.items()) + "}"


def parse_reply(cleaned):
    """(status, topic, sentiment, summary) for a cleaned reply."""
    if cleaned is None or cleaned == "":
        return ("empty", None, None, None)
    dec = json.JSONDecoder(object_pairs_hook=dict, parse_int=_Raw, parse_float=_Raw,
                           parse_constant=_reject)
    try:
        obj, end = dec.raw_decode(cleaned)
    except ValueError:
        return ("error", None, None, None)
    if cleaned[end:].strip() or not isinstance(obj, dict):
        return ("error", None, None, None)

    def field(k):
        v = obj.get(k)
        if v is None:
            return None
        return v if isinstance(v, str) and not isinstance(v, _Raw) else _text(v)

    return ("parsed", field("topic"), field("sentiment"), field("summary"))


def url_host(url):
    if url is None or "://" not in url:
        return None
    return url.split("://", 1)[1].split("/", 1)[0].lower()


def repair_mojibake(text):
    out, i, n = [], 0, 0
    while i < len(text):
        c = text[i]
        if c in "ÂÃ" and i + 1 < len(text) and "\x80" <= text[i + 1] <= "\xbf":
            out.append(text[i + 1] if c == "Â" else chr(ord(text[i + 1]) + 0x40))
            i += 2
            n += 1
        else:
            out.append(c)
            i += 1
    return n, "".join(out)


WORD = re.compile(r"\S+")
