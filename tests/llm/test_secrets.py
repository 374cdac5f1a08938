"""All keys, tokens and passwords here are made up from fixed numbers and open nothing."""

import base64
import hashlib
import re

from lectern.llm.jobs import secret_spans
from lectern.llm.secrets import find_secrets, secrets_in
from tests.llm.rows import odd_documents


def value(tag, body):
    size = len(body)
    digits = size.to_bytes(2) if size > 255 else size.to_bytes(1)
    return bytes([tag, *([size] if size < 128 else [0x80 | len(digits), *digits])]) + body


def number(n, size=1):
    return value(2, n.to_bytes(size))


RSA = value(0x30, number(0) + b"".join(number(7 + i, 40) for i in range(8)))
ALGORITHM = value(0x30, value(6, b"\x2a\x86\x48"))
GENERAL = value(0x30, number(0) + ALGORITHM + value(4, RSA))
CURVE = value(0x30, number(1) + value(4, b"k" * 32) + value(0xA0, value(6, b"\x2a\x03")))
PUBLIC = value(0x30, ALGORITHM + value(3, b"\0" + RSA))
SIGNATURE = value(0x30, number(1, 32) + number(2, 32))
BROKEN = value(0x30, number(0) + b"".join(number(7 + i, 40) for i in range(8))[:-1])
OPENSSH = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b"")) \
    + (1).to_bytes(4) + b"".join(len(x).to_bytes(4) + x for x in (b"public" * 9, b"private" * 9))


def spans(text, kind):
    return [text[a:b] for k, a, b in secrets_in(text) if k == kind]


def test_keys_are_told_by_their_nested_lengths():
    for key in (RSA, GENERAL, CURVE, OPENSSH):
        line = base64.b64encode(key).decode()
        assert spans(f"é key: {line}AAAA and more", "private_key") in ([line], [line.rstrip("=")])
        wrapped = "\n".join(re.findall(".{1,64}", line))
        for text in (wrapped, wrapped.replace("\n", "\r\n"), wrapped.replace("\n", "\\n")):
            pem = f"-----BEGIN PRIVATE KEY-----\n{text}\n-----END PRIVATE KEY-----"
            assert spans(pem, "private_key") == [text]
            twice = base64.b64encode(pem.encode()).decode()
            assert spans(f"data: {twice}", "private_key") == [twice]
        assert spans(f"x {key.hex()} y", "private_key") == [key.hex()]
        assert spans(f"x {key.hex().upper()}00 y", "private_key") == [key.hex().upper()]
    for other in (PUBLIC, SIGNATURE, BROKEN, b"0" + bytes(90), GENERAL[:-1]):
        assert not spans(base64.b64encode(other).decode(), "private_key")
        assert not spans(other.hex(), "private_key")


def test_tokens_are_told_by_their_header():
    def token(header):
        return ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (header, b'{"sub": 1}', b"s" * 32))

    signed = token(b'{"alg": "HS256", "typ": "JWT"}')
    assert spans(f"Bearer {signed}, then", "signed_token") == [signed]
    for header in (b'{"typ": "JWT and nothing else"}', b'{"alg": 5, "typ": "JWT"}', b'{"alg": "HS256"'):
        assert not spans(token(header), "signed_token")


def test_plain_patterns():
    text = """Password: 'abcdefgh' token=short api_key = "x-1234567" AKIA0123456789AB AKIA0 ſecret=longs-is-no-s """ + "0a" * 16
    assert [(k, text[a:b]) for k, a, b in secrets_in(text)] == [
        ("assign", "Password: 'abcdefgh"), ("assign", 'api_key = "x-1234567'), ("access", "AKIA0123456789AB"), ("hex", "0a" * 16)]
    # a match that is too short still takes its characters
    assert secrets_in("token=secret:abcdefgh") == []


def test_odd_rows(spark):
    df = odd_documents(spark, "spans", "kind")
    rows = find_secrets(df).collect()
    assert len(rows) == df.count() and not any(r.spans for r in rows)
    long = spark.createDataFrame([(1, "word " * 300000 + "token=" + "9" * 40, 0)], "doc_id long, text string, start int")
    assert [(s.kind, s.start) for s in find_secrets(long).first().spans] == [("assign", 1500000), ("hex", 1500006)]
    assert find_secrets(df.limit(0)).count() == 0


def test_counts_and_digest_of_stored_documents(spark, tmp_root):
    texts = {1: "token=12345678 " + "0a" * 16, 2: None, 3: RSA.hex()}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_root}/documents.parquet")
    got = {r.doc_id: r for r in secret_spans(spark, tmp_root).collect()}
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex, got[1].spans) == (1, 0, 1, "assign:0:14,hex:15:47")
    assert got[1].base_sha256 == hashlib.sha256(got[1].spans.encode()).hexdigest()
    assert (got[2].n_assign, got[2].spans, got[2].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    end = len(texts[3])
    assert got[3].spans == f"hex:0:{end},private_key:0:{end}"
    assert got[3].base_sha256 == hashlib.sha256(f"hex:0:{end}".encode()).hexdigest()
