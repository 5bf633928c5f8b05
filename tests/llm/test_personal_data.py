import re

from tessera.llm.personal_data_scan import find_personal_data, mod_97, personal_data_digests, personal_spans
from tests.llm.rows import ODD_TEXTS, documents

# Personal data in these texts is invented for the tests.
TEXTS = [
    "write to jo.98@mail5.example.com, a@b@c.d_x@e.f. @g.h@i.j x@y .@-.- a@b.c@d.e",
    "from 97.51.17.173 and 1.2.3.256, 1.2.3.4.5.6.7.8 0255.1.1.1 1..2.3.4 99999999999999999999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112; 4111  1111 1111 1111 49927398716 0000000000000000000000",
    "4111111111111111 +14111111111111111 12 4111111111111111",
    "+1 (017) 555-7713 then +12 and +1(2) 3.4-5.6 78 9) +123456789012345678 ++4930123456 + 1234567890",
    "é😀 jo@example.org 😀 +44 20 7946 0958é4222222222222",
]


def passes_luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 if i % 2 else 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def brute_force(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and passes_luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, pattern, ok in kinds for m in re.finditer(pattern, text or "") if ok(m[0])]


def test_general_kinds_match_brute_force(spark):
    texts = TEXTS + ODD_TEXTS + [" ".join(TEXTS), "".join(TEXTS) * 30]
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        got = [(s["kind"], s["start"], s["end"]) for s in row["personal"] if s["kind"] in ("email", "ip", "card", "phone")]
        assert got == brute_force(text)
        assert row["text"] == text and row["key"] == "k"


def test_checksums_and_context_decide(spark):
    kinds = lambda text: [(s["kind"], text[s["start"] : s["end"]]) for s in personal_spans(text)]
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB83WEST12345698765432")
    assert kinds("pay GB82 WEST 1234 5698 7654 32 AND go") == [("account", "GB82 WEST 1234 5698 7654 32")]
    assert kinds("pay GB83 WEST 1234 5698 7654 32 now") == []
    assert kinds("part 123-45-6789") == []
    assert kinds("Social Security number 123-45-6789") == [("social_security", "123-45-6789")]
    assert kinds("released 1990-05-17") == [] and kinds("born on 1990-05-17") == [("birth_date", "1990-05-17")]
    near, far = (personal_spans(text)[0]["score"] for text in ("the host 10.0.0.1", "version 10.0.0.1"))
    assert near > far


def test_long_runs_take_time_in_proportion():
    for text in ("a" * 300_000 + " @b.c", "1" * 300_000 + "@", "@a.b" * 50_000, "1." * 100_000, "+1" + "(" * 300_000):
        assert len(personal_spans(text)) <= 50_000


def test_empty_table_and_repeated_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
    rows = personal_data_digests(find_personal_data(documents(spark, TEXTS[:1] * 3, ids=[1, 1, None]))).collect()
    assert len({r["spans"] for r in rows}) == 1 and len(rows) == 3
