import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(hashes):
    """The last hash and, for every leaf, the hashes before and after it in each run."""
    below, paths = [[i] for i in range(len(hashes))], [[] for _ in hashes]
    while len(hashes) > 1:
        runs = [range(a, min(a + 8, len(hashes))) for a in range(0, len(hashes), 8)]
        for run in runs:
            for i in run:
                step = "".join(hashes[run.start : i]), "".join(hashes[i + 1 : run.stop])
                for leaf_at in below[i]:
                    paths[leaf_at].append(step)
        below = [[x for i in run for x in below[i]] for run in runs]
        hashes = [sha("".join(hashes[i] for i in run)) for run in runs]
    return hashes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*row), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    climbed = {g: climb([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in names}
    root, upper = climb([climbed[g][0] for g in names])
    out = []
    for g, above in zip(names, upper):
        for (_, _, own, row), path in zip(sorted(groups[g], key=lambda x: x[:3]), climbed[g][1]):
            changed = own
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None:
                changed = leaf(*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            for before, after in path + above:
                changed = sha(before + changed + after)
            out.append((row[0], own, climbed[g][0], root, sha("".join(a + b for a, b in path + above)), changed, changed == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sizes", [{"en": 150, "de": 9, None: 8, "é": 1, "": 3}, {"en": 1}, {"en": 70}, {str(i): 1 + i % 3 for i in range(20)}])
def test_equals_a_tree_built_by_hand(spark, tmp_path, sizes):
    rows = [(10 * i + len(str(g)), "web" if i % 2 else None, g, i, None if i % 11 == 7 else f"Text É {i} ABC" * (i % 4)) for g, n in sizes.items() for i in range(n)]
    # Repeated rows, repeated keys and a missing key.
    rows += [rows[0], (*rows[0][:4], "other"), (None, *rows[0][1:])] if len(rows) > 100 else []
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in queries.prove_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == expected(rows)


def test_no_rows(spark):
    leaves = spark.createDataFrame([], "group string, key long, hash string, row struct<id:long>")
    assert merkle.proofs(leaves).count() == 0


def test_any_change_of_a_row_shows(spark):
    rows = spark.range(100).select(F.lit("a").alias("group"), F.col("id").alias("key"), merkle.row_hash(F.col("id")).alias("hash"), F.struct("id").alias("row"))
    proved = merkle.proofs(rows)
    wrong = merkle.folded(merkle.row_hash(F.col("row.id") + 1), F.col("path"))
    assert proved.filter(merkle.folded(F.col("hash"), F.col("path")) == F.col("root")).count() == 100
    assert proved.filter(wrong == F.col("root")).count() == 0
