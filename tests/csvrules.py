"""A plain-Python reading of one upload line, written from the CSV dialect's
rules, used to check the Spark reader line by line."""

from __future__ import annotations

import re

_INT = re.compile(r"-?[0-9]+\Z")
_BLANK = re.compile(r"[ \t\n\x0b\f\r]*\Z")


def is_blank(line: str) -> bool:
    return bool(_BLANK.match(line))


def parse(line: str):
    """``(malformed, message, label)`` of one non-blank line."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                c = line[j]
                if c == "\\" and j + 1 < n and line[j + 1] in '"\\':
                    buf.append(line[j + 1])
                    j += 2
                    continue
                if c == '"':
                    closed = True
                    break
                buf.append(c)
                j += 1
            if not closed:
                return True, None, None
            if j + 1 == n:
                fields.append("".join(buf))
                break
            if line[j + 1] == ",":
                fields.append("".join(buf))
                i = j + 2
                if i == n:
                    fields.append("")
                    break
                continue
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                break
            fields.append(line[i:k])
            i = k + 1
            continue
        k = line.find(",", i)
        if k < 0:
            fields.append(line[i:])
            break
        fields.append(line[i:k])
        i = k + 1
        if i == n:
            fields.append("")
            break
    if len(fields) != 2:
        return True, None, None
    message, label = fields
    if label == "":
        value = None
    elif _INT.match(label) and -2 ** 31 <= int(label) < 2 ** 31:
        value = int(label)
    else:
        return True, None, None
    return False, (message if message != "" else None), value
