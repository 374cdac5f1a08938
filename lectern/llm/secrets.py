"""Secrets in texts: plain patterns, and keys and tokens confirmed by their structure.

Text that merely looks encoded is not reported as a key. Each candidate in base64 or hex is
decoded and parsed first: a private key must be a known container whose nested lengths fit into
each other to the last byte, a signed token must open with a header that names its algorithm.
The parsed length also tells where a key ends, however its lines are wrapped."""

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# kind, pattern, and how long which group must be
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]{32,}"), 0, 32),
]
KINDS = ["assign", "access", "hex", "private_key", "signed_token"]

# nothing encoded is confirmed without so many characters in a row; most texts hold no such run
SOLID = re.compile("[A-Za-z0-9+/_.-]{40}")
BREAK = r"(?:\\r|\\n|[\r\n])+[ \t]*"        # a line break, also one written as an escape
# A container of a key begins with byte 0x30, which base64 writes as M and one of A to P.
# The other openings are "openssh-key-v1" and "-----BEGIN", encoded.
ENCODED = re.compile(rf"(?:(?<=\\[rn])|(?<![A-Za-z0-9+/_]))(?:M[A-P]|b3BlbnNzaC1r|LS0tLS1CRUdJ)[A-Za-z0-9+/_-]{{38,}}"
                     rf"(?:{BREAK}[A-Za-z0-9+/_-]+)*={{0,2}}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6f70656e7373682d6b65792d7631)[0-9A-Fa-f]{60,}", re.IGNORECASE)
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[wy][A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
OPENSSH = b"openssh-key-v1\0"
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def nested_length(data: bytes, at: int) -> tuple[int, int] | None:
    """Where the value that is announced at ``at`` begins and ends; None without a valid length."""
    if at + 2 > len(data):
        return None
    size, at = data[at + 1], at + 2
    if size >= 0x80:
        digits = size & 0x7F
        size = int.from_bytes(data[at:at + digits])
        if not 1 <= digits <= 4 or size < 0x80:
            return None
        at += digits
    return (at, at + size) if at + size <= len(data) else None


def members(data: bytes, begin: int, end: int) -> list[tuple[int, int, int]]:
    """Tag, begin and end of the values that fill a container exactly; none if they do not."""
    found = []
    while begin < end:
        span = nested_length(data, begin)
        if span is None or span[1] > end:
            return []
        found.append((data[begin], *span))
        begin = span[1]
    return found


def der_key(data: bytes) -> int:
    """Length of the private key that ``data`` begins with (RSA, DSA, elliptic curve, or any in
    its general or encrypted container), or 0."""
    span = nested_length(data, 0) if data[:1] == bytes([SEQUENCE]) else None
    parts = members(data, *span) if span else []
    tags = [tag for tag, _, _ in parts]
    if tags[:1] == [INTEGER]:
        version = int.from_bytes(data[parts[0][1]:parts[0][2]])
        numbers = len(tags) in (6, 9) and set(tags) == {INTEGER}
        general = tags[1:3] == [SEQUENCE, OCTETS] and _names_algorithm(data, parts[1])
        curve = tags[1:2] == [OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}
        return span[1] if version <= 1 and (numbers or general or curve) else 0
    encrypted = tags == [SEQUENCE, OCTETS] and _names_algorithm(data, parts[0])
    return span[1] if encrypted else 0


def _names_algorithm(data: bytes, part: tuple[int, int, int]) -> bool:
    return [tag for tag, _, _ in members(data, *part[1:])][:1] == [OBJECT_ID]


def openssh_key(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` begins with, or 0: cipher, key derivation
    and its options, the number of keys, each public key, then the private part."""
    if not data.startswith(OPENSSH):
        return 0
    at = len(OPENSSH)

    def skip(at: int) -> int:
        return at + 4 + int.from_bytes(data[at:at + 4]) if at + 4 <= len(data) else len(data) + 1

    for _ in range(3):
        at = skip(at)
    keys = int.from_bytes(data[at:at + 4])
    at += 4
    for _ in range(min(keys, len(data)) + 1):
        at = skip(at)
    return at if keys and at <= len(data) else 0


def key_length(data: bytes) -> int:
    """Bytes of the private key that ``data`` begins with, or 0. A text in which a key stands
    encoded once more counts whole."""
    if data.startswith(b"-----BEGIN"):
        return len(data) if any(kind == "private_key" for kind, _, _ in confirmed(data.decode("latin-1"))) else 0
    return der_key(data) or openssh_key(data)


def _unwrapped(text: str) -> tuple[str, list[tuple[int, int]]]:
    """Encoded text without its line breaks, and how many characters stand before and are cut
    at each break."""
    lines, breaks, at, kept = [], [], 0, 0
    for b in re.finditer(BREAK, text):
        lines.append(text[at:b.start()])
        kept += b.start() - at
        breaks.append((kept, len(b.group())))
        at = b.end()
    return "".join([*lines, text[at:]]), breaks


def _decoded(text: str) -> bytes:
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    text = text[:-1] if len(text) % 4 == 1 else text
    return base64.b64decode(text + "=" * (-len(text) % 4))


def confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every private key and signed token in a text."""
    if not SOLID.search(text):
        return
    at = 0
    while m := ENCODED.search(text, at):
        body, breaks = _unwrapped(m.group())
        size = key_length(_decoded(body))
        chars = -(-size * 4 // 3)
        chars += len(body[chars:]) - len(body[chars:].lstrip("=")) if size else 0
        end = m.start() + chars + sum(cut for before, cut in breaks if before < chars)
        if size:
            yield "private_key", m.start(), end
        first_line = m.start() + (breaks[0][0] + breaks[0][1] if breaks else len(m.group()))
        at = end if size else first_line        # a key may begin on the next line
    for m in HEX_KEY.finditer(text):
        digits = m.group()
        if size := key_length(binascii.unhexlify(digits[:len(digits) // 2 * 2])):
            yield "private_key", m.start(), m.start() + 2 * size
    for m in TOKEN.finditer(text):
        try:
            header = json.loads(_decoded(m.group().split(".")[0]))
        except ValueError:
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            yield "signed_token", m.start(), m.end()


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of all secrets in a text, by start and
    then by kind in the order of ``KINDS``."""
    plain = [(kind, *m.span()) for kind, pattern, group, least in PATTERNS
             for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return sorted([*plain, *confirmed(text)], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``: an array of kind, start and end.

    Reads the whole ``text``; a null text is empty and has no spans. Repeated rows are searched
    each, other columns are ignored, and an empty table gives no rows. No data moves
    between tasks."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in secrets_in(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))],
                                             ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")
