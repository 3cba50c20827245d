import hashlib
import os
import re

from tierwell.llm import personal_data as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else None,
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def brute(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m.group())]


def base_spans(row):
    return [f"{kind}:{s.start}:{s.end}" for kind in PLAIN for s in row[kind]]


def test_base_spans_match_plain_patterns(spark):
    # Addresses and numbers are made up for the test.
    texts = [None, "", "a@b.c", "x@y a@b.cd_e@f.gh.", "é😀 a.b+c@d-e.example.org😀 @ @@ a@ @b.c", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255",
             "4111 1111-1111 1111, 4111111111111112 and 41111111111111110000", "+1 (202) 555-0143. +1 +12345678 +1234567 +1(2)3(",
             "a" * 50_000, "1" * 50_000, "1." * 20_000, "a." * 20_000 + "@", "9 " * 20_000, "+1 " + "( " * 9_000, "me@example.com " * 300]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    rows = p.find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if len(texts[row.doc_id] or "") < 50_000:  # the plain patterns take quadratic time on a long run
            assert base_spans(row) == brute(texts[row.doc_id]), texts[row.doc_id][:60]


def test_many_matches_in_one_text(spark):
    # Made-up logs: every line has an address, a card or a plain number.
    text = "\n".join((f"10.{i % 300}.0.{i % 99} é", f"+1 555 {i:07} x", f"no {i}", f"u{i}@example.org")[i % 4] for i in range(12_000))
    row = p.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert base_spans(row) == brute(text)


def test_secrets_are_learnt_from_votes(spark):
    # Invented tokens and sentences.
    rows = [(i, f'some words {i} here, token = "{hashlib.sha1(str(i).encode()).hexdigest()}" and page {i % 90} of chapter 3')
            for i in range(200)]
    rows.append((999, f'odd announcement "{hashlib.sha1(b"x").hexdigest()}" here'))
    for row in p.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = dict(rows)[row.doc_id]
        assert [text[s.start:s.end] for s in row.secret] == re.findall("[0-9a-f]{40}", text)


def test_reliable_labelers_win():
    chance = p.reliabilities({(1, 1, 1): 100.0, (-1, -1, -1): 400.0, (1, 1, -1): 20.0, (-1, -1, 1): 30.0})
    assert chance[1, 1, 1] > 0.9 > 0.5 < chance[1, 1, -1] and chance[-1, -1, -1] < 0.1 and chance[-1, -1, 1] < 0.5


def test_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = p.document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("secret")] == expected
        assert (row.n_email, row.n_phone) == tuple(sum(s.startswith(k) for s in expected) for k in ("email", "phone"))
    assert p.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
