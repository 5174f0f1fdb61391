from tests.llm.corpus import prose
from wattline.llm.words import token_ids, word_ids


def words(text: str) -> list[int]:
    return word_ids(text.encode()).tolist()


def test_word_ids_ignore_case_punctuation_and_position():
    assert words("“Straße”, ÉTÉ—x2!") == words("  STRASSE été\u00a0x2")
    assert len(set(words("ab ba a b aab"))) == 5
    assert words("") == words(" ?! ") == []


def test_each_ideograph_is_a_word():
    assert words("日本語abc") == words("日 本 語 abc")


def test_token_ids_preserve_case_and_punctuation_runs():
    assert len(set(token_ids(b"Hey!! hey! Hey"))) == 4


def test_long_text_word_ids_match_concatenated_parts():
    parts = [prose(seed, 20_000) for seed in range(6)]
    assert words(" ".join(parts)) == [word for part in parts for word in words(part)]
    assert len(words("x" * 600_000)) == 3
