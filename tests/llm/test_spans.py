"""Secrets and personal data. All credentials and numbers here are made up for the tests."""

import random
import re
import string

from pyspark.sql import functions as F

from orbitload.llm import pii, secrets

from .rows import documents, odd_documents, prose

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
SECRETS = [("assign", ASSIGN, lambda m: len(m[2]) >= 8), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
           ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PERSONAL = [
    ("email", re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
    ("ip", re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    ("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(digits(m[0])) <= 15),
]


def expected(text, rules):
    return [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, fits) in enumerate(rules)
            for m in pattern.finditer(text or "") if fits(m)]


def check(frame, column, rules):
    kinds = {kind for kind, _, _ in rules}
    for row in frame.collect():
        found = [tuple(s) for s in row[column] if s.kind in kinds]
        assert found == sorted(expected(row.text, rules)), row.text[:200]


def mixed(pieces, n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(pieces) for _ in range(draw.randrange(40))) for _ in range(n)]


def test_known_secrets(spark):
    pieces = ["token", "Secret", "api_key", "=", ": ", '"', "abcdefgh", "AKIA", "AKIAABCDEFGHIJKL", "0123456789abcdef", " ", "é😀", "x", "-", "A1"]
    check(secrets.find_secrets(documents(spark, mixed(pieces, 1500, 1))), "secrets", SECRETS)


def test_random_tokens_are_told_from_names(spark):
    draw = random.Random(2)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(60)]
    names = [f"{a}-{b}-{a}-{c}-2024-{b}" for a, b, c in (draw.choices(["report", "summary", "session", "january"], k=3) for _ in range(60))]
    rows = secrets.find_secrets(documents(spark, [f"see {t} now" for t in keys + names])).orderBy("doc_id").collect()
    found = [bool(r.secrets) for r in rows]
    assert sum(found[:60]) >= 50 and sum(found[60:]) <= 3


def test_secrets_are_blanked_out(spark):
    text = "é token = abcdefgh1 and " + "0123456789abcdef" * 2 + " end"
    rows = secrets.without_secrets(documents(spark, [text, None, prose(1, 30)])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["é [assign] and [hex] end", None, prose(1, 30)]


def test_personal_data(spark):
    pieces = [*"0123456789" * 2, *" -.@+()a_Z%é😀", "..", "4111 1111 1111 1111", "a@b.c", "1.2.3.4", "+1 (555) 123-4567", "@x.y.z"]
    check(pii.find_personal_data(documents(spark, mixed(pieces, 1500, 3))), "pii", PERSONAL)


def test_checksums_and_context_add_spans(spark):
    texts = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now", "ssn 123-45-6789", "part 123-45-6789"]
    rows = pii.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.pii] for r in rows] == [["iban"], [], ["national_id"], []]


def test_account_numbers_end_before_the_next_word(spark):
    number = "DE89 3704 0044 0532 0130 00"
    texts = [f"to {n}{after}" for n in (number, number.replace(" ", "")) for after in (" BIC COBADEFF", " EUR 500", " 17", ", thanks", "")]
    rows = pii.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[r.text[s.start:s.end] for s in r.pii if s.kind == "iban"] for r in rows] == [[number]] * 5 + [[number.replace(" ", "")]] * 5


def test_copies_of_a_key_do_not_hide_it(spark):
    draw = random.Random(4)
    keys = ["".join(draw.choices(string.ascii_letters + string.digits, k=40)) for _ in range(400)]
    tested = documents(spark, keys).select("text", F.explode(secrets.tested_tokens(F.col("text"))).alias("token")).select("text", "token.p").collect()
    often = min(tested, key=lambda r: abs(r.p - 0.12)).text
    rows = secrets.find_secrets(documents(spark, [*keys, *[often] * 800])).where("size(secrets) > 0").collect()
    assert sum(r.text == often for r in rows) == 801 and len(rows) >= 0.95 * 1200


def test_odd_rows(spark):
    docs = odd_documents(spark)
    long = documents(spark, ["1 " * 50_000, "a." * 50_000, "a@" + "b." * 50_000, "1" * 100_000], first=50)
    assert secrets.find_secrets(docs).count() == pii.find_personal_data(docs).count() == docs.count()
    assert len(pii.find_personal_data(long).collect()) == len(secrets.find_secrets(long).collect()) == 4
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_texts_with_very_many_matches(spark):
    # Addresses, keys and tokens made up for the test; positions must hold across blocks of matches.
    draw = random.Random(4)
    mail = " ".join(f"é{i}@mail{i % 7}.org" for i in range(20_000))
    keys = " ".join("".join(draw.choices("0123456789abcdef", k=40)) for _ in range(2_000))
    row = pii.summary(pii.find_personal_data(documents(spark, [mail]))).first()
    found = [tuple(map(int, span.split(":")[1:])) for span in row.spans.split(",")]
    assert found == [m.span() for m in re.finditer(r"[0-9]+@mail[0-9]\.org", mail)]
    secret = secrets.summary(secrets.find_secrets(documents(spark, [keys]))).first()
    assert secret.n_hex == 2_000 and secret.spans.split(",")[-1] == f"hex:{len(keys) - 40}:{len(keys)}"
    assert secrets.without_secrets(documents(spark, [keys])).first().text == " ".join(["[hex]"] * 2_000)
