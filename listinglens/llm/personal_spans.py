"""Exact patterns for personal data, and looser mentions that may be personal data too.

All offsets are code points. Every search is linear in the length of the text, also for
texts that are one long word.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

KINDS = ("email", "ip", "card", "phone")
FEATURES = 4096
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?=\.)(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

# Mentions: digits with up to two marks between them, and names joined by an at sign that may
# be spelt out, as in "name [at] host [dot] org".
ANY = r"[0-9@]|[(\[]at[)\]]"
_NUMBER = re.compile(r"\+?\(?[0-9](?:[ ()./_-]{0,2}[0-9])*")
_AT = re.compile(r"@| ?[(\[]at[)\]] ?")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]+)*")


def _luhn(digits: str) -> bool:
    doubled = [2 * int(c) for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(v - 9 * (v > 9) for v in doubled)) % 10 == 0


def _local_start(text: str, end: int, stop: int) -> int:
    """Where the run of address characters before ``end`` begins, not before ``stop``."""
    while end > stop and text[end - 1] in _LOCAL:
        end -= 1
    return end


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of addresses, IPv4 numbers, card numbers that pass their check digit
    and international phone numbers; leftmost without overlap within a kind."""
    found, after = [], 0
    at = text.find("@")
    while at >= 0:
        start, host = _local_start(text, at, after), _DOMAIN.match(text, at + 1)
        if start < at and host:
            after = host.end()
            found.append((start, 0, after))
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 38:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(len, _DIGITS.findall(m.group()))) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


class Mention(NamedTuple):
    start: int
    end: int
    kind: int  # of the exact span that it meets, -1 if none
    key: str  # equal for the same number or address, however written
    part: str  # equal for numbers with the same end, or addresses with the same name
    features: tuple[int, ...]


def _feature(name: str, value: object) -> int:
    return crc32(f"{name} {value}".encode()) % FEATURES


def mentions(text: str, exact: list[tuple[int, int, int]]) -> list[Mention]:
    """What may be personal data, in text order, with what a model can know about it.
    Features describe a mention's form and the words beside it, not whether it fits a pattern."""
    spans, after = [], 0
    for m in _AT.finditer(text):
        start, host = _local_start(text, m.start(), after), _HOST.match(text, m.end())
        if start < m.start() and host:
            after = host.end()
            name = text[start:m.start()].lower()
            parts = re.split(r"\.| ?[(\[]dot[)\]] ?", host.group().lower())
            spans.append((start, after, f"{name}@{'.'.join(parts)}", name, ("at", len(parts), m.group() == "@")))
    taken = {(a, b) for a, b, *_ in spans}
    cut = sorted(taken)
    i = 0
    for m in _NUMBER.finditer(text):
        while i < len(cut) and cut[i][1] <= m.start():
            i += 1
        if i < len(cut) and cut[i][0] < m.end():
            continue  # digits of an address
        runs = _DIGITS.findall(m.group())
        digits = "".join(runs)
        if len(digits) >= 4:
            form = ("number", min(len(digits), 20), tuple(map(len, runs[:6])))
            spans.append((m.start(), m.end(), digits, digits[-7:], form))
    spans.sort()
    out, i = [], 0
    for start, end, key, part, form in spans:
        while i < len(exact) and exact[i][2] <= start:
            i += 1
        met = min((kind for a, kind, b in exact[i:i + 8] if a < end and b > start), default=-1)
        before = text[max(0, start - 24):start].lower().split()[-1:]
        behind = text[end:end + 24].lower().split()[:1]
        features = (_feature("kind", form[0]), _feature("size", form[:2]), _feature("form", form),
                    _feature("before", before), _feature("behind", behind))
        out.append(Mention(start, end, met, key, part, features))
    return out
