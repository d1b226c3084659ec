import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import suffix_tree
from tillroll.llm.suffix_tree import scores


def test_baseline_is_exact_whatever_the_tree_holds(documents):
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")) + ["\n"] for r in documents.collect()}
    counts = Counter(w for k, t in texts.items() if k % 4 for w in t)
    n, v = counts.total(), len(counts)
    for least in (2, 30):
        for r in scores(documents, F.col("doc_id") % 4 == 0, least_count=least).collect():
            tokens = texts[r.doc_id]
            assert r.held_out == (r.doc_id % 4 == 0)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
            assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens), rel_tol=1e-9)
            assert -math.inf < r.score < 0


def test_contexts_predict_held_out_texts(spark):
    """Texts in which every word has two likely successors are scored better than by frequencies alone."""
    pick, texts = random.Random(3), []
    for i in range(300):
        word, text = pick.randrange(50), []
        for _ in range(60):
            text.append(f"w{word}")
            word = (word * 7 + pick.choice([1, 2])) % 50
        texts.append((i, " ".join(text)))
    rows = scores(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 == 0).filter("held_out").collect()
    per_token = sum(r.score for r in rows) / sum(r.n_tokens for r in rows)
    base = sum(r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert base < -1.5 and per_token > -0.5  # log10(1 / 50) against log10(1 / 2)


def _texts(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choice(["a b", "b a c", "c", "d d", "E f é"]) for _ in range(pick.randrange(1, 30))) for _ in range(n)]


def _plain_tree(texts: list[list[str]], least_count: int, discount: float):
    """A function from the words before and a word to its probability, by counting in dictionaries."""
    n = Counter(w for t in texts for w in t)
    total = n.total()
    follows = Counter((tuple(t[i - k : i]), t[i]) for t in texts for i in range(len(t)) for k in (1, 2, 3) if i >= k)
    times = Counter()
    for (context, _), seen in follows.items():
        times[context] += seen

    def chance(context: tuple, word: str) -> float:
        return follows[context, word] / times[context] if context else max(n[word] / total, suffix_tree.RARE)

    def own(context: tuple, word: str) -> float:
        seen = follows[context, word]
        good = seen >= least_count and seen * math.log2(chance(context, word) / chance(context[1:], word)) >= math.log2(total)
        return (seen - discount) / times[context] if good else 0.0

    def probability(context: tuple, word: str) -> float:
        if not context:
            return (n[word] - discount if word in n else max(discount * len(n), 1)) / total
        return own(context, word) + (1 - sum(own(context, w) for w in n)) * probability(context[1:], word)

    return n, probability


def test_equals_a_tree_of_dictionaries(spark):
    """Held-out and training texts have the same scores as by plain counting, and all probabilities add up to one."""
    texts = [t.lower().split() + ["\n"] for t in _texts(8, 60)]
    texts[0][0] = "unheard"
    n, probability = _plain_tree([t for i, t in enumerate(texts) if i % 4], 2, 0.75)
    rows = spark.createDataFrame([(i, " ".join(t[:-1])) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    for r in scores(rows, F.col("doc_id") % 4 == 0).collect():
        t = texts[r.doc_id]
        want = sum(math.log10(probability(tuple(t[max(i - 3, 0) : i]), t[i])) for i in range(len(t)))
        assert math.isclose(r.score, want, rel_tol=1e-6)
    for context in ((), ("a",), ("b", "a"), ("c", "a", "b"), ("d", "d", "d"), ("unheard",)):
        assert math.isclose(sum(probability(context, w) for w in [*n, "new"]), 1, rel_tol=1e-9)


def test_frequent_words_have_states_for_parts_of_their_contexts(spark, monkeypatch):
    """However finely the tree is split, contexts still predict what follows."""
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(_texts(9, 400))], "doc_id long, text string").repartition(3)
    whole = {r.doc_id: r for r in scores(rows, F.col("doc_id") % 4 == 0).collect()}
    monkeypatch.setattr(suffix_tree, "BRANCH", 500)
    monkeypatch.setattr(suffix_tree, "LOT", 300)
    split = {r.doc_id: r for r in scores(rows, F.col("doc_id") % 4 == 0).collect()}
    assert all(math.isclose(r.base_score, whole[i].base_score, rel_tol=1e-9) and r[:5] == whole[i][:5] for i, r in split.items())
    before, after = (sum(r.score for r in found.values()) for found in (whole, split))
    assert abs(after / before - 1) < 0.1 and len(split) == len(whole)


def test_scores_do_not_depend_on_how_the_tree_is_split(spark, monkeypatch):
    """Words that are too frequent for one task have the same states as in a tree in one piece."""
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(_texts(9, 400))], "doc_id long, text string").repartition(3)
    whole = {r.doc_id: r.score for r in scores(rows, F.col("doc_id") % 4 == 0).collect()}
    monkeypatch.setattr(suffix_tree, "BRANCH", 500)
    monkeypatch.setattr(suffix_tree, "LOT", 300)
    split = {r.doc_id: r.score for r in scores(rows, F.col("doc_id") % 4 == 0).collect()}
    assert len(split) == len(whole) and all(math.isclose(score, whole[i], rel_tol=1e-6) for i, score in split.items())


def test_rare_sequences_count_in_a_large_corpus(spark):
    """Four occurrences among six million tokens are enough to predict a word."""
    filler = spark.range(300).selectExpr("id AS doc_id", "repeat('so it goes on ', 5000) AS text")
    rare = spark.createDataFrame([(1000 + i, "quartz anvil" if i < 5 else f"anvil other{i}") for i in range(9)], "doc_id long, text string")
    rows = {r.doc_id: r for r in scores(filler.unionAll(rare), F.col("doc_id") == 1004).filter("doc_id >= 1000").collect()}
    assert rows[1004].train_tokens > 6_000_000
    assert rows[1004].score > -8  # about -6 for the first word, and little for the second and the end


def test_no_rows_and_nothing_to_learn_from(documents, no_documents):
    assert scores(no_documents, F.lit(False)).count() == 0
    rows = scores(documents, F.lit(True)).collect()
    assert len(rows) == documents.count() and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)
