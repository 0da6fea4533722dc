"""Secrets in texts: known patterns, and encoded keys and tokens confirmed by their structure."""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.plans.common import table

#: Patterns by kind, with the group whose length counts and the characters that it needs.
PATTERNS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = (*PATTERNS, "signed-token", "private-key")

# Where an encoded secret can start: '{' is e in base64, a DER sequence (byte 0x30) is M, and
# OpenSSH keys open with their name.  Keys may be broken into lines, also by a written \n.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(e[A-Za-z0-9_-]{9,}+)\.([A-Za-z0-9_-]++)\.([A-Za-z0-9_-]++)")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])(?:M|b3BlbnNzaC1rZXktdjE)(?:[A-Za-z0-9+/]|\r?\n|\\[rn])*+={0,2}")
_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee]737368)[0-9A-Fa-f]{30,}+")
_BREAK = re.compile(r"\r?\n|\\[rn]|=")
_OPENSSH = b"openssh-key-v1\0"

#: Bytes of the shortest key; shorter sequences may be there by chance.
MIN_KEY = 40

#: Bytes of a signature by the method that a token's header names; others have any length.
SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}

# Tags of DER values.
_INTEGER, _OCTETS, _OID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _der_values(data: bytes, at: int, end: int, most: int | None = None) -> list[tuple[int, int, int]]:
    """Tag, first content byte and end of the DER values in ``data[at:end]``; none if a length doesn't fit."""
    found = []
    while at < end and len(found) != most:
        tag, size, at = data[at], data[at + 1] if at + 1 < end else 0xFF, at + 2
        if size >= 0x80:
            width = size & 0x7F
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > end:
            return []
        found.append((tag, at, at + size))
        at += size
    return found


def _der_key(data: bytes) -> int:
    """Size of the private key in DER that ``data`` begins with, or 0.

    Keys are sequences of a version number and the key's numbers (RSA, DSA), one byte
    string (elliptic curves), or a method's name and a byte string (PKCS 8; without a
    version if encrypted).  Every nested length has to fit.
    """
    outer = _der_values(data, 0, len(data), most=1)
    if not outer or outer[0][0] != _SEQUENCE or outer[0][2] < MIN_KEY:
        return 0
    parts = _der_values(data, *outer[0][1:])
    tags = [tag for tag, *_ in parts]
    versioned = tags[:1] == [_INTEGER] and data[parts[0][1]:parts[0][2]] in (b"\0", b"\1")
    known = versioned and (tags[1:2] == [_OCTETS] or len(tags) in (6, 9) and set(tags) == {_INTEGER})
    method = int(versioned)
    if tags[method:method + 2] == [_SEQUENCE, _OCTETS]:
        known = [tag for tag, *_ in _der_values(data, *parts[method][1:])][:1] == [_OID]
    return outer[0][2] if known else 0


def _openssh_key(data: bytes) -> int:
    """Size of the OpenSSH private key that ``data`` begins with, or 0.

    Its name is followed by cipher, key derivation and its options, the number of keys,
    the public keys and the private part, each but the number as a length and its bytes.
    """
    after = lambda at: at + 4 + int.from_bytes(data[at:at + 4], "big")
    count = after(after(after(len(_OPENSSH))))
    keys = int.from_bytes(data[count:count + 4], "big")
    if not data.startswith(_OPENSSH) or not 1 <= keys <= 16:
        return 0
    at = count + 4
    for _ in range(keys + 1):
        at = after(at)
    return at if at <= len(data) else 0


def _decoded(code: str) -> bytes:
    """The bytes of base64 text in either alphabet, whatever its padding."""
    code = code[:len(code) - (len(code) % 4 == 1)]
    return binascii.a2b_base64(code.replace("-", "+").replace("_", "/") + "=" * (-len(code) % 4))


def _is_signed(header: str, signature: str) -> bool:
    """Whether a token's header is JSON that names a method, and the signature is as long as it should be."""
    try:
        method = json.loads(_decoded(header))["alg"]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    size = len(_decoded(signature))
    return isinstance(method, str) and method != "none" and size == SIGNATURE_BYTES.get(method, size)


def _spans(text: str) -> Iterator[tuple[int, int, str]]:
    for kind, (pattern, group, least) in PATTERNS.items():
        yield from ((*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)
    for m in _TOKEN.finditer(text):
        if _is_signed(m[1], m[3]):
            yield *m.span(), "signed-token"
    for m in _BASE64.finditer(text):
        if m.end() - m.start() < MIN_KEY:
            continue
        data = _decoded(_BREAK.sub("", m[0]))
        size = _der_key(data) or _openssh_key(data)
        if size:
            end = (4 * size + 2) // 3
            for gap in _BREAK.finditer(m[0]):  # line breaks within the key, and padding right behind it
                if gap.start() > end - (gap[0] != "="):
                    break
                end += gap.end() - gap.start()
            yield m.start(), m.start() + end, "private-key"
    for m in _HEX.finditer(text):
        data = bytes.fromhex(m[0][:len(m[0]) // 2 * 2])
        size = _der_key(data) or _openssh_key(data)
        if size:
            yield m.start(), m.start() + 2 * size, "private-key"


def secret_spans(text: Column) -> Column:
    """Spans of secrets in ``text`` as an array of ``kind``, ``start`` and ``end`` (in code points).

    They are sorted by start, then kind.  Assigned passwords, access ids and long hex numbers
    are told by their patterns.  Whatever could be base64 or hex of a private key or a signed
    token is decoded and only reported if its inner structure is right: versions, names and
    all nested lengths of a key, method and signature of a token.  Spans of different kinds
    may overlap.  A null or empty text has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rank = {name: i for i, name in enumerate(KINDS)}

    def find(texts: pa.Array) -> pa.Array:
        found = (sorted(_spans(text.as_py() or ""), key=lambda s: (s[0], rank[s[2]], s[1])) for text in texts)
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in found], kind)

    return F.arrow_udf(find, "array<struct<kind: string, start: bigint, end: bigint>>")(text)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, and where all of them are."""
    found = table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(listed(of(*PATTERNS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
