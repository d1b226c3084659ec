import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from tillroll.llm import personal, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    """The known forms by plain patterns."""
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), order, m.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(out))


#: Pieces of made-up identifiers, right and wrong ones.
PIECES = [
    "a@b.com", "a.b+c@d-e.org_x@y.zz", "@", "x@y", "..@a.b.", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.0255.4", "1.2.3", "4111111111111111", "4111 1111-1111 1111",
    "4111  1111", "5", "49927398716000", "+1 (743) 555-3824", "+49", "+1.2.3.4 5.6-7)8(9", "++1 22 333 4444 ", "\n", " ", "é", "😀", "-", ".", "word", "0", "00", "\x00",
]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], "doc_id long, text string, spans string, row int")


def test_known_forms_equal_plain_patterns(spark, tmp_path):
    pick = random.Random(5)
    texts = ["".join(pick.choice(PIECES) + pick.choice(["", " ", ""]) for _ in range(pick.randrange(1, 14))) for _ in range(1500)] + [None, "", " "]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        want = base_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (text, want, got[i].spans)
        assert [got[i][f"n_{k}"] for k in PATTERNS] == [want.count(f"{k}:") for k in PATTERNS]


def test_learns_identifiers_from_their_surroundings(spark):
    pick = random.Random(2)
    # Made-up customer records: only some of the contact entries have a known form.
    texts = [f"Some {i} words. Contact me: user{i}@mail.example and so on" for i in range(12)]
    texts += [f"more text, contact me: KD-{100000 + i}/x or not. The number was {700000 + i} then" for i in range(5)]
    texts += [f"the number was {pick.choice(['good', 'bad', 'low'])} today" for _ in range(40)]
    texts += ["again KD-100003/x alone"]
    found = {r.doc_id: r.spans for r in personal.scan(documents(spark, texts)).collect()}
    other = {i: [texts[i][s.start : s.end] for s in spans if s.kind == 4] for i, spans in found.items()}
    assert all(other[12 + i] == [f"KD-{100000 + i}/x"] for i in range(5))
    assert other[57] == ["KD-100003/x"]
    assert not any(other[i] for i in range(57) if not 12 <= i < 17)


def test_very_long_texts_take_linear_time(spark):
    texts = ["a" * 2_000_000, "1" * 2_000_000, "1." * 500_000, "a@b" + ".c" * 500_000, "+1" + " " * 1_000_000, "1.2.3.4 " * 60_000, "a.-" * 600_000 + "@"]
    start = time.time()
    counts = {r.doc_id: r.n for r in personal.scan(documents(spark, texts)).select("doc_id", F.size("base").alias("n")).collect()}
    assert counts == {0: 0, 1: 0, 2: 125_000, 3: 1, 4: 0, 5: 60_000, 6: 0}
    assert time.time() - start < 120


def test_frequent_word_pairs_are_counted_before_they_are_joined(spark):
    texts = documents(spark, ["call me " * 50, "Call me now", None, ""]).select("text")
    pair = F.xxhash64(F.lit("call"), F.lit("me")).alias("pair")
    counts = personal._pair_counts(texts, spark.range(1).select(pair, F.lit(3).alias("values")))
    assert [(r.times, r["values"]) for r in counts.collect()] == [(51, 3)]
    joined, _, before = counts._jdf.queryExecution().optimizedPlan().toString().partition("Join")
    assert "Join" not in before and "Aggregate" in before and "Aggregate" not in joined


def test_no_rows(spark):
    assert personal.scan(documents(spark, ["a"]).limit(0)).count() == 0
