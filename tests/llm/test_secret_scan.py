"""Test secret detection in plaintext and nested encodings. All credentials in this file are fake."""

import base64
import bz2
import gzip
import hashlib
import json
import lzma
import random
import zlib
from urllib.parse import quote

import pytest
import zstandard

from stillhere.llm import layers, plans
from stillhere.llm.layers import Worklist
from stillhere.llm.secret_scan import scan_secrets
from tests.llm.brute_force import find_plaintext_secrets
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, prose, read_table_rows

SECRET = "password=madeUp42word"


def base64_encode(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def percent_encode(text: str) -> str:
    return "".join(f"%{byte:02X}" for byte in text.encode())


def unicode_escape(text: str) -> str:
    return "".join(f"\\u{ord(char):04x}" for char in text)


ENCODED_SECRETS = {
    quote(SECRET): ["url"],
    quote(quote(quote(SECRET))): ["url"] * 3,
    unicode_escape(SECRET): ["unicode"],
    SECRET.replace("=", "&#x3D;").replace("p", "\\x70", 1): ["unicode"],
    SECRET.replace("ss", "s\u200bs").replace("=", "\uff1d"): ["unicode"],
    base64_encode(SECRET): ["base64"],
    **{
        base64_encode(compress(SECRET.encode())).rstrip("="): ["base64", "compressed"]
        for compress in (
            gzip.compress,
            zlib.compress,
            bz2.compress,
            lzma.compress,
            zstandard.compress,
        )
    },
    unicode_escape(
        percent_encode(
            base64_encode(
                zlib.compress(base64_encode(percent_encode(SECRET)).encode())
            ).rstrip("=")
        )
    ): (["unicode", "url", "base64", "compressed", "base64", "url"]),
}


def run_secret_scan(spark, texts, **options):
    return [
        row[2:]
        for row in sorted(scan_secrets(make_docs_df(spark, texts), **options).collect())
    ]


def test_plaintext_secrets_match_reference(spark):
    rng = random.Random(0)
    parts = [
        "ToKen",
        "toKen",
        "api_key",
        "passwd",
        "=",
        " : ",
        '"',
        " ",
        "é",
        "\n",
        "AKIA",
        "ABC123",
        "0123abcd" * 2,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 300_000) + " " + SECRET,
        *("".join(rng.choices(parts, k=40)) for _ in range(500)),
    ]
    findings = [
        [secret[:3] for secret in secrets if not secret.layers]
        for secrets, _ in run_secret_scan(spark, texts)
    ]
    assert findings == [find_plaintext_secrets(text) for text in texts]
    assert {kind for secrets in findings for kind, _, _ in secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_encoded_secrets_map_to_exact_source_spans(spark):
    prefix = "é %41 \\u0041 \U0001f600 "
    results = run_secret_scan(
        spark, [f"{prefix}{encoded} after" for encoded in ENCODED_SECRETS]
    )
    for ((first, *others), complete), (text, encodings) in zip(
        results, ENCODED_SECRETS.items(), strict=True
    ):
        assert complete and first == (
            "assign",
            len(prefix),
            len(prefix + text),
            encodings,
        )
        # Some formats store short input uncompressed, so the secret is also detected without decompression.
        assert all(
            first.start < other.start < other.end <= first.end for other in others
        )


def test_detects_secrets_in_common_tool_output_formats(spark):
    nested_base64 = SECRET
    for _ in range(12):
        nested_base64 = base64_encode(nested_base64)
    texts = [
        nested_base64,
        "https://host.example/a/" + base64_encode(SECRET),
        base64.encodebytes(b"x " * 25 + SECRET.encode() + b" y" * 80).decode(),
        base64.urlsafe_b64encode(b"\xfb\xff\xfe " + SECRET.encode()).decode(),
        json.dumps(json.dumps({"password": "madeUp42word"})),
    ]
    assert [
        {secret.kind for secret in secrets}
        for secrets, _ in run_secret_scan(spark, texts)
    ] == [{"assign"}] * len(texts)


def test_decodes_alphanumeric_base64_at_every_offset(spark):
    encoded = base64_encode(SECRET)
    prefixes = [
        "v",
        "v1",
        "v12",
        "v123",
        *(base64_encode("lead: ")[offset:] for offset in (1, 2, 3)),
    ]
    assert all((prefix + encoded).isalnum() for prefix in prefixes)
    expected = [
        ([("assign", len(prefix), len(prefix + encoded), ["base64"])], True)
        for prefix in prefixes
    ]
    assert run_secret_scan(spark, [prefix + encoded for prefix in prefixes]) == expected


def test_normalizes_unicode_obfuscation_inside_byte_encodings(spark):
    obfuscated = (
        SECRET.replace("ss", "s\u200bs")
        .replace("Up", "U\u00adp")
        .replace("=", "\uff1d")
    )
    encodings_by_text = {
        quote(obfuscated): ["url", "unicode"],
        base64_encode(obfuscated).rstrip("="): ["base64", "unicode"],
        base64_encode(zlib.compress(SECRET.encode("utf-16-le"))).rstrip("="): [
            "base64",
            "compressed",
            "unicode",
        ],
        base64_encode(zlib.compress(SECRET.encode("utf-16-be"))).rstrip("="): [
            "base64",
            "compressed",
            "unicode",
        ],
        "\0".join(SECRET): ["unicode"],
    }
    expected = [
        ([("assign", 2, 2 + len(text), encodings)], True)
        for text, encodings in encodings_by_text.items()
    ]
    assert (
        run_secret_scan(spark, [f"é {text} after" for text in encodings_by_text])
        == expected
    )


def test_decompresses_concatenated_streams_and_ignores_trailing_bytes(spark):
    first = (prose(1, 80) + " " + SECRET[:5]).encode()
    second = (SECRET[5:] + " " + prose(2, 80)).encode()
    compressors = (
        gzip.compress,
        zlib.compress,
        bz2.compress,
        lzma.compress,
        zstandard.compress,
    )
    texts = [
        base64_encode(compress(first) + compress(second) + suffix).rstrip("=")
        for compress in compressors
        for suffix in (b"", b"trailing junk")
    ]
    assert run_secret_scan(spark, texts) == [
        ([("assign", 0, len(text), ["base64", "compressed"])], True) for text in texts
    ]


def test_reports_plaintext_secret_once_and_ignores_malformed_input(spark):
    corrupt_payloads = [
        base64_encode(magic + b"not what it claims")
        for magic in (b"\x1f\x8b", b"BZh", b"\xfd7zXZ\x00", b"(\xb5/\xfd")
    ]
    malformed_texts = [
        *corrupt_payloads,
        "\\ud800 \\Uffffffff &#0; &#1; &#9999999; %ff %",
        "\u200b",
        base64_encode(random.Random(0).randbytes(9999)),
    ]
    assert run_secret_scan(spark, [f"%20 {SECRET}", *malformed_texts]) == [
        ([("assign", 4, 25, [])], True)
    ] + [([], True)] * len(malformed_texts)


def test_decompression_bomb_marks_scan_incomplete_without_aborting(spark):
    ((secrets, complete),) = run_secret_scan(
        spark,
        [f"{base64_encode(bz2.compress(bytes(10**7)))} {base64_encode(SECRET)}"],
        spare_chars=1000,
    )
    assert [secret.layers for secret in secrets] == [["base64"]] and not complete


def test_worklist_terminates_when_layer_decompresses_to_itself(monkeypatch):
    def decompress_to_self(layer, _):
        yield layer.child(layer.text, "compressed", lambda start, end: (start, end))

    monkeypatch.setattr(layers, "_decompressed", decompress_to_self)
    worklist = Worklist("abc", 10**6)
    assert len([*worklist]) == 2 and worklist.complete


@pytest.mark.parametrize(
    ("text", "n_layers"), [("plain", 1), ("%41 \\x42", 4), ("%2541 \\x42", 6)]
)
def test_worklist_deduplicates_layers_with_same_decoded_text(text, n_layers):
    assert len([*Worklist(text, 1000)]) == n_layers


def test_plan_reports_plaintext_secrets(spark, small_dir):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    rows = plans.secret_spans(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        plaintext_spans = [
            ":".join(map(str, secret))
            for secret in find_plaintext_secrets(texts[row.doc_id])
        ]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in plaintext_spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(plaintext_spans).encode()).hexdigest()
        )
        assert set(plaintext_spans) <= set(row.spans.split(","))
