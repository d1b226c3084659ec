import random

import pytest

from tillroll.llm import tokens


def test_long_white_space_is_cut_where_the_splitter_cuts(monkeypatch, tokenizers):
    path, pick = f"{tokenizers}/byte_bpe_50k.json", random.Random(6)
    whole = tokens.byte_level(path)
    monkeypatch.setattr(tokens, "LONG_BLANK", 3)
    cut = tokens.byte_level(path)
    for _ in range(3000):
        text = "".join(pick.choice(["a", "Bc", "1", ".", "'s", "\x1c", "\xa0", " ", " ", "\n", "\t", "\u3000"]) for _ in range(pick.randrange(20)))
        assert cut(text) == whole(text), repr(text)


@pytest.mark.parametrize("blank", [" ", "\n", " \n\t"])
def test_a_million_blanks_do_not_stop_the_job(tokenizers, blank):
    ids = tokens.byte_level(f"{tokenizers}/byte_bpe_50k.json")("start" + blank * 1_000_000 + "end")
    assert 0 < len(ids) <= 3_000_010
