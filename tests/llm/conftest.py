import os

import pytest

#: Letters, separators and accents for made-up texts.
WORDS = "the of and tion über élan Ñandu thing or anea with stone river cloud green seven eight lamp".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts with copies, near copies, odd rows and columns whose names clash with results."""
    import random

    pick = random.Random(7)
    texts = [" ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(pick.randrange(20, 90))) for _ in range(40)]
    texts += [texts[3]] * 12 + [texts[5] + " end", texts[5].upper(), texts[6] + "\n" + texts[7], "x\x00y " * 60, "", None, " \t\n", "a", "a b", "ab" * 400]
    texts += [texts[8][:150] + texts[9][50:260] + texts[8][100:]]
    rows = [(i, t, "en" if i % 3 else None, i, "clash", 1.5) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, size int, shard string, fp double"
    return spark.createDataFrame(rows, schema).repartition(4)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
