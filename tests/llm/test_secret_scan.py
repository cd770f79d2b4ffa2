"""All credentials, users and hosts in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from tallymill.llm import queries, secret_scan
from tallymill.llm.secret_scan import (
    FINDING_KINDS,
    SECRET,
    STRONG_PATTERNS,
    WEAK_PATTERNS,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    uses_python_workers,
)

AWS_ACCESS_KEY_ID = "AKIA" + "TEST1234" * 2
HEX_KEY = "0123456789abcdef" * 2
RANDOM_KEY = "Made/Up+1" * 4 + "Key0"

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
BASE_RULES = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def find_base_spans(text, whole=False):
    findings = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in BASE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def find_all_spans(text, max_distance):
    """Return the expected findings using a brute-force pairwise comparison of candidates."""
    scope_boundaries = [
        m.start() for m in re.finditer(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)", text)
    ]
    candidates = [
        (
            pattern.kind,
            *m.span(pattern.group),
            pattern in STRONG_PATTERNS,
            pattern.role == SECRET,
        )
        for pattern in STRONG_PATTERNS + WEAK_PATTERNS
        for m in re.finditer(pattern.regex, text, re.ASCII)
        if len(m[pattern.group]) >= pattern.min_length
    ]
    strong_matches = [candidate for candidate in candidates if candidate[3]]
    candidates = [
        p
        for p in candidates
        if p[3] or not any(q[1] <= p[1] and p[2] <= q[2] for q in strong_matches)
    ]

    def is_credential_pair(p, q):
        same_scope = sum(b < p[1] for b in scope_boundaries) == sum(
            b < q[1] for b in scope_boundaries
        )
        return (
            same_scope
            and p[4] != q[4]
            and 0 <= max(p[1] - q[2], q[1] - p[2]) <= max_distance
        )

    findings = [
        p[:3]
        for p in candidates
        if p[3] or any(is_credential_pair(p, q) for q in candidates)
    ]
    return sorted(findings, key=lambda span: (span[1], FINDING_KINDS.index(span[0])))


def spans(findings):
    return [(finding.kind, finding.start, finding.end) for finding in findings]


def test_weak_candidates_are_reported_only_in_credential_pairs(spark):
    cases = {
        f"see {RANDOM_KEY} here": [],
        "user=bob at https://db.example.test": [],
        f"{AWS_ACCESS_KEY_ID} {RANDOM_KEY}": [
            ("access", AWS_ACCESS_KEY_ID),
            ("random_key", RANDOM_KEY),
        ],
        f"{AWS_ACCESS_KEY_ID}\n\n{RANDOM_KEY}": [("access", AWS_ACCESS_KEY_ID)],
        "user: bob\npwd: abc!": [("account", "bob"), ("passphrase", "abc!")],
        "user: bob\n[other]\npwd: abc!": [],
        f"user=bob{' ' * 252}pwd=abcd": [("account", "bob"), ("passphrase", "abcd")],
        f"user=bob{' ' * 253}pwd=abcd": [("account", "bob"), ("passphrase", "abcd")],
        "😀 db://amy:pw@db.example.test:54/x": [
            ("url_user", "amy"),
            ("url_password", "pw"),
            ("url_host", "db.example.test:54"),
        ],
        f'TOKEN = "{HEX_KEY}"': [("assign", HEX_KEY), ("hex", HEX_KEY)],
    }
    findings_by_doc = dict(
        secret_scan.scan(documents(spark, list(enumerate(cases)))).collect()
    )
    actual = {
        text: [
            (kind, text[start:end])
            for kind, start, end in spans(findings_by_doc[doc_id])
        ]
        for doc_id, text in enumerate(cases)
    }
    assert actual == cases


def test_candidates_pair_at_any_distance_within_a_scope(spark):
    template = "SecretAccessKey: {}\nSessionToken: {}\nAccessKeyId: {}"
    filler = "lorem ipsum\n" * 10_000
    cases = {
        template.format(
            RANDOM_KEY, "MadeUp" * 150, "ASIA" + "TEST1234" * 2
        ): template.format(*"###"),
        f"user=bob {filler}pwd=abcd": f"user=# {filler}pwd=#",
        f"user=bob {filler}\npwd=abcd": f"user=bob {filler}\npwd=abcd",
    }
    rows = secret_scan.redact(documents(spark, list(enumerate(cases))), "#").collect()
    for row in sorted(rows):
        assert row.text == list(cases.values())[row.doc_id]
    assert len(rows) == len(cases)


@pytest.fixture(scope="module")
def jumbled():
    fragments = [
        AWS_ACCESS_KEY_ID,
        HEX_KEY,
        RANDOM_KEY,
        "AKIA12",
        "ASIA" + "TEST1234" * 2,
        "token=",
        "Api_Key': '",
    ]
    fragments += [
        "pwd=ab12",
        "user=bob",
        "host: db.test",
        "x://u:p@h.test",
        "secret=x",
        "ſecret=",
    ]
    fragments += [
        "é😀",
        " ",
        " ",
        " ",
        "\n",
        "\n\n",
        "\n[a]\n",
        "lorem ipsum dolor",
        "abc",
        "=",
    ]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]


def test_findings_match_brute_force_search(spark, jumbled):
    findings_by_doc = dict(
        secret_scan.scan(documents(spark, list(enumerate(jumbled))), reach=20).collect()
    )
    for doc_id, text in enumerate(jumbled):
        assert spans(findings_by_doc[doc_id]) == find_all_spans(text, 20), text
        assert spans(
            finding for finding in findings_by_doc[doc_id] if finding.strong
        ) == find_base_spans(text)


def test_redaction_merges_overlapping_and_adjacent_spans(spark, jumbled):
    rows = secret_scan.redact(
        documents(spark, list(enumerate(jumbled))), "#", reach=20
    ).collect()
    assert len(rows) == len(jumbled)
    for row in rows:
        characters = list(jumbled[row.doc_id])
        for _, start, end in find_all_spans(jumbled[row.doc_id], 20):
            characters[start:end] = "#" * (end - start)
        assert row.text == re.sub("#+", "#", "".join(characters))
        assert row.n_chars == len(row.text)


def test_redacts_all_credentials_in_a_large_document(spark):
    docs_df = documents(spark, [(1, "user=bob pwd=abcd é " * 20_000)])
    assert secret_scan.redact(docs_df, "#").first().text == "user=# pwd=# é " * 20_000


def test_duplicate_rows_and_null_ids_are_scanned_independently(spark):
    rows = [
        (1, AWS_ACCESS_KEY_ID),
        (1, AWS_ACCESS_KEY_ID),
        (1, f" {HEX_KEY}"),
        (None, HEX_KEY),
        (None, None),
    ]
    actual = secret_scan.scan(documents(spark, rows)).collect()
    expected = [(doc_id, find_base_spans(text)) for doc_id, text in rows]
    assert to_sorted_tuples(
        (doc_id, spans(findings)) for doc_id, findings in actual
    ) == to_sorted_tuples(expected)


def test_edge_case_rows_pass_through_without_python_workers(odd_docs, no_docs):
    redacted_df = secret_scan.redact(odd_docs)
    assert to_sorted_tuples(redacted_df.collect()) == to_sorted_tuples(
        odd_docs.collect()
    )
    assert redacted_df.dtypes == odd_docs.dtypes and not uses_python_workers(
        redacted_df
    )
    assert secret_scan.scan(odd_docs).count() == len(EDGE_CASE_ROWS)
    assert secret_scan.scan(no_docs).count() == 0


def test_report_matches_reference_on_sample_documents(spark, sample_dir, sample_texts):
    rows = queries.build_secret_report(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.n_assign for row in rows)
    for row in rows:
        base_spans = find_base_spans(sample_texts[row.doc_id], whole=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in base_spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialized_spans.count(f"{kind}:") for kind, *_ in BASE_RULES
        )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        "😀 my_Token = 'abcdefgh'": "assign:5:22",
        f"{HEX_KEY}api_key:{AWS_ACCESS_KEY_ID}": "hex:0:33,assign:32:60,access:40:60",
        f"{AWS_ACCESS_KEY_ID}SECRET={HEX_KEY}": "access:0:26,assign:20:59,hex:27:59",
        "password=abcdefg": "",
        None: "",
    }
    documents(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.build_secret_report(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (serialized_spans, hashlib.sha256(serialized_spans.encode()).hexdigest())
        for serialized_spans in cases.values()
    ]
