import random
import re

from tillroll.llm.quality import judge


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, seen, repeated_lines = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered)


def test_counts_and_plain_limits(spark, documents, tokenizers):
    extra = spark.createDataFrame([(900, "a b\na b\n \n\n\t\na b\r\nc # $|", "en"), (901, "one two three four five six seven eight nine " * 4, "en"), (902, "\u00a0x\u2003y\x1cz", None)], "doc_id long, text string, lang string")
    docs = documents.select("doc_id", "text", "lang").unionAll(extra).selectExpr("*", "0 AS kept", "0 AS n_words", "'' AS language")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in judge(docs, tokenizers).collect():
        n, *_, repeated = counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert not (r.base_failed and r.kept)


def test_symbol_soup_is_rejected_and_prose_kept(spark, tokenizers):
    pick = random.Random(1)
    prose = "the river ran past old stone houses where people sold bread and told stories about winter storms".split()
    rows = [(i, " ".join(pick.choice(prose) for _ in range(80)), "en") for i in range(60)]
    rows += [(100 + i, " ".join(pick.choice(prose)[:2] + pick.choice(["%%%", "$#$", "~^~", "\x02\x03"]) for _ in range(80)), "en") for i in range(5)]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizers).filter("kept").collect()}
    assert kept == set(range(60))


def test_texts_that_say_little_for_their_length_are_rejected(spark, tokenizers):
    """Long texts of few words have more entropy than short good ones, yet too little for their length."""
    pick = random.Random(2)
    prose = [a + b for a in "stone river house bread winter story people garden".split() for b in "s ly ful less ness ward like man".split()]
    rows = [(i, " ".join(pick.sample(prose, 25) if i % 2 else pick.choices(prose, k=600)), "en") for i in range(80)]
    rows += [(100 + i, " ".join(pick.choice(prose[:24]) for _ in range(600)), "en") for i in range(4)]
    judged = {r.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizers).collect()}
    assert not any(r.base_failed for r in judged.values())
    assert {i for i, r in judged.items() if r.kept} == set(range(80))


def test_no_rows(no_documents, tokenizers):
    assert judge(no_documents, tokenizers).count() == 0
