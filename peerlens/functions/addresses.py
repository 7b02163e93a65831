"""Validation of port address text.

Spark has no IP address type, so validity is a regular expression over the text,
evaluated in the JVM. IPv4 is four decimal numbers 0-255 without leading zeros.
IPv6 is the standard text form: eight groups of 1-4 hex digits, or fewer around
exactly one ``::``, optionally ending in a dotted IPv4 part that stands for two
groups. Prefix lengths, zones and spaces are not allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_V4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_G = "[0-9A-Fa-f]{1,4}"


def _ipv6_pattern() -> str:
    forms = [rf"(?:{_G}:){{7}}{_G}", rf"(?:{_G}:){{6}}{_V4}"]
    for left in range(0, 8):
        head = "" if left == 0 else rf"(?:{_G}:){{{left - 1}}}{_G}"
        room = 7 - left
        tail = "" if room == 0 else rf"(?:{_G}(?::{_G}){{0,{room - 1}}})?"
        forms.append(head + "::" + tail)
    for left in range(0, 6):
        head = "" if left == 0 else rf"(?:{_G}:){{{left - 1}}}{_G}"
        forms.append(head + "::" + rf"(?:{_G}:){{0,{5 - left}}}{_V4}")
    return "|".join(forms)


# Anchored with \A and \z: Java's $ would also match before a trailing newline.
IPV4_PATTERN = rf"\A{_V4}\z"
IPV6_PATTERN = rf"\A(?:{_ipv6_pattern()})\z"


def is_valid_ipv4(text: Column) -> Column:
    return text.rlike(IPV4_PATTERN)


def is_valid_ipv6(text: Column) -> Column:
    return text.rlike(IPV6_PATTERN)


def full_ipv6(text: Column) -> Column:
    """A valid IPv6 address as eight groups of four lower-case hex digits, so equal addresses are equal text."""
    octets = [F.regexp_extract(text, r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)\z", i) for i in (1, 2, 3, 4)]
    a, b, c, d = [F.lpad(F.conv(octet, 10, 16), 2, "0") for octet in octets]
    dotted = F.concat(F.regexp_replace(text, r"[0-9]+(?:\.[0-9]+)+\z", ""), a, b, F.lit(":"), c, d)
    halves = F.split(F.lower(F.when(text.contains("."), dotted).otherwise(text)), "::")
    left, right = [F.filter(F.split(F.coalesce(F.get(halves, i), F.lit("")), ":"), lambda g: g != "") for i in (F.lit(0), F.lit(1))]
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(left) - F.size(right))
    return F.array_join(F.transform(F.concat(left, zeros, right), lambda g: F.lpad(g, 4, "0")), ":")
