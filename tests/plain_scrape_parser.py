"""A plain-Python reading of the text exposition format, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import math
import re

NAME = r"[a-zA-Z_:][a-zA-Z0-9_:]*"
VALUE = re.compile(r"(NaN|[+-]Inf|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def _labels(text: str):
    """Read ``{k="v",...}`` from the start of text; return (labels, rest) or None."""
    if not text.startswith("{"):
        return {}, text
    i, out = 1, {}
    while True:
        if text[i:i + 1] == "}":
            return out, text[i + 1:]
        m = re.match(r"[a-zA-Z_][a-zA-Z0-9_]*", text[i:])
        if not m or text[i + m.end():i + m.end() + 2] != '="':
            return None
        key = m.group(0)
        j = i + m.end() + 2
        val = []
        while True:
            if j >= len(text):
                return None
            c = text[j]
            if c == "\\":
                nxt = text[j + 1:j + 2]
                if nxt not in ("\\", '"', "n"):
                    return None
                val.append("\n" if nxt == "n" else nxt)
                j += 2
            elif c == '"':
                j += 1
                break
            elif c == "\n":
                return None
            else:
                val.append(c)
                j += 1
        if key in out:
            return None
        out[key] = "".join(val)
        if text[j:j + 1] == ",":
            j += 1
        elif text[j:j + 1] != "}":
            return None
        i = j


def parse_line(line: str, fetched_at: dt.datetime):
    m = re.match(NAME, line)
    if not m:
        return None
    name, rest = m.group(0), line[m.end():]
    got = _labels(rest)
    if got is None:
        return None
    labels, rest = got
    if not rest.startswith(" "):
        return None
    parts = rest[1:].split(" ")
    if len(parts) not in (1, 2) or not VALUE.fullmatch(parts[0]):
        return None
    v = parts[0]
    value = float("nan") if v == "NaN" else math.inf if v == "+Inf" else -math.inf if v == "-Inf" else float(v)
    ts = fetched_at
    if len(parts) == 2:
        if not re.fullmatch(r"-?[0-9]+", parts[1]):
            return None
        ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=int(parts[1]))
    return name, labels, value, ts


def parse_page(body: str, fetched_at: dt.datetime):
    """Yield (line_no, name, labels, value, ts) and count skipped lines."""
    rows, skipped = [], 0
    for no, line in enumerate(body.split("\n"), start=1):
        if line == "" or line.startswith("#"):
            continue
        got = parse_line(line, fetched_at)
        if got is None:
            skipped += 1
        else:
            rows.append((no, *got))
    return rows, skipped


def render(name: str, labels: dict) -> str:
    def esc(v):
        return v.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n")
    return name + "{" + ",".join(f'{k}="{esc(labels[k])}"' for k in sorted(labels)) + "}"
