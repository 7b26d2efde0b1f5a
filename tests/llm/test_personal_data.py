"""Base spans against the plain patterns in Python, and masking."""

import hashlib
import random
import re
import time

from spotflow.llm.personal_data import BASE_KINDS, candidates, mask_personal_data, personal_data_report

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute_force(text):
    spans = []
    for order, kind in enumerate(BASE_KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((m.start(), order, m.end()))
    joined = ",".join(f"{BASE_KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))
    return *(sum(k == i for _, i, _ in spans) for k in range(4)), hashlib.sha256(joined.encode()).hexdigest()


# personal data and credentials below are made up for the test
BITS = ["a.b@c.d", "@", ".", "x", "é🙂", " ", "-", "+1 (269) 555-3296", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1",
        "256.1.1.1", "001.2.3.4", "1", "23", "+", "%", "A", "a@b.c.@d.e", "+49-30-1234567", "(", ")", "\n", "12345678901234567890123"]


def test_base_spans_match_plain_patterns(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices(BITS, k=rng.randrange(14)))) for i in range(600)]
    rows += [(1, rows[1][1]), (None, "a@b.c"), (900, None), (901, ""), (902, "1" * 30_000), (903, "a" * 30_000 + "@b.c"), (904, "1 " * 20_000)]
    table = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, found int")
    found = personal_data_report(table).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in found))) == sorted(repr((i, *brute_force(t))) for i, t in rows)


def test_secrets_are_added_and_masked(spark):
    rows = [(i, f'é say token = "{i}{'ab12' * 9}" or mail x{i}@mail1.example.com now', "k") for i in range(100, 140)]
    rows += [(1, "A plain text of 3 words.", "k"), (2, None, "k"), (3, "commit 0123456789abcdef0123456789abcdef01234567", "k")]
    rows = [(i, f"see commit {i}{'0f' * 12}", "k") for i in range(200, 230)] + rows
    masked = {r.doc_id: tuple(r) for r in mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, found string")).collect()}
    assert masked[100] == (100, 'é say token = "[SECRET]" or mail [EMAIL] now', "k")
    assert [masked[i] for i in (1, 2, 3)] == rows[-3:]


def test_empty_table(spark):
    assert personal_data_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_long_text_with_many_numbers_takes_seconds(spark):
    # made-up addresses in documentation ranges, and numbers that are nothing
    text = " ".join(f"192.0.2.{i % 256} {i:05d}" for i in range(60_000))
    began = time.monotonic()
    (row,) = personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.n_ip == 60_000
    last = row.spans.split(",")[-1].split(":")
    assert text[int(last[1]) : int(last[2])] == "192.0.2.95"
    assert time.monotonic() - began < 60


def test_a_secret_may_begin_with_many_letters(spark):
    secret = "abcdefgh" * 9 + "7"  # made up for the test
    found = candidates(spark.createDataFrame([(1, f"token={secret}")], "id long, text string")).first().found
    assert [span.value for span in found] == [secret]
