"""Word hashes, shingles, the cleaning measures and the rules, against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm import grams
from tributary.llm.quality_classifier import PAIRS, features
from tributary.llm.quality_rules import clean_documents, line_fault, line_faults, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT = st.lists(st.sampled_from(["a", "A", "b", "é", "日本", "#x|", " ", "\n", "\t", " ", "\v"]), max_size=60).map("".join)


def raw(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_measures_equal_plain_python(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    want = len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(covered)
    assert text_measures(raw(text)) == want


@settings(max_examples=200, deadline=None)
@given(TEXT)
def test_shingle_set_size_equals_plain_python(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text)]
    want = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    assert len(grams.shingle_set(raw(text))) == len(want)


@pytest.mark.parametrize("text", ["ab cd " * 100_000, "x" * 400_000 + " y", " " * 300_000 + "a b"])
def test_long_texts_hash_like_their_words(text):
    words = WORD.findall(text)
    apart = {w: grams.word_hashes(raw(w))[0] for w in set(words)}
    assert grams.word_hashes(raw(text)).tolist() == [apart[w] for w in words]


def test_repetition_counts_wherever_it_stands():
    few, many = [f"w{i * i % 11}" for i in range(400)], [f"word{i}" for i in range(400)]
    share = lambda words: features(raw(" ".join(words)))[PAIRS + 2]
    windows = lambda words: [words[i : i + 200] for i in range(0, len(words), 200)]
    for words in (few + many, many + few, few + many[:30], few[:50], many):
        assert share(words) == pytest.approx(1 - sum(len(set(w)) for w in windows(words)) / len(words), abs=1e-6)
    assert share(few + many) == share(many + few) > 0.4


def test_rules_fault_furniture_and_pass_prose():
    assert line_fault("The harbour was quiet, and nobody had seen the boat since Friday.") is None
    assert line_fault("") is None
    assert line_fault("Home | News | Sport | Weather | Contact") == "navigation"
    assert line_fault("buy*** now### cheap$$$ pills%%%") == "punctuation"
    assert line_fault("go go go go go go go go go go") == "repetition"
    assert line_fault("THIS OFFER ENDS TODAY SO CALL US RIGHT NOW") == "shouting"
    assert line_fault("This site uses cookies.") == "notice"


def test_notices_go_and_sentences_about_them_stay():
    for line in ("Sign in to comment", "  Back to top", "© 2019 Example Press", "Diese Seite verwendet Cookies.", "Tous droits réservés", "Все права защищены"):
        assert line_fault(line) == "notice", line
    for line in ("She had to sign in to the guest book before the tour.", "He told us to log in to the old machine.", "It was a long way back to top form."):
        assert line_fault(line) is None, line


def test_runs_of_labels_are_menus_in_any_language():
    prose = "The harbour was quiet, and nobody had seen the boat since Friday."
    for menu in (["Home", "News", "Sport", "Contact us", "About"], ["Startseite", "", "Über uns", "Preise", " ", "Hilfe", "Kontakt"], ["首页", "新闻", "体育", "关于我们", "联系"], ["समाचार", "खेल", "मौसम", "संपर्क", "सहायता"]):
        named = [m for m in menu if m.strip()]
        assert [f for m, f in zip(menu, line_faults(menu)) if m.strip()] == ["navigation"] * len(named)
        assert line_faults([prose, *menu, prose])[:: len(menu) + 1] == [None, None]
        assert not any(line_faults(named[:4] + [prose] + named[:4]))
    assert not any(line_faults(["Two eggs,", "some flour,", "a little milk,", "salt,", "and butter."]))
    assert not any(line_faults(["- eggs", "- flour", "- milk", "- salt", "- butter"]))


def test_menus_reject_a_document_and_words_are_counted_alike(spark):
    # made-up texts: a menu alone, and lines whose words only an ideographic space parts
    wide = "\n".join(["a|b|c|d|e|f　g"] + [f"word{i}　word{i}b" for i in range(60)])
    rows = [(1, "\n".join(f"Topic{i}" for i in range(64))), (2, wide)]
    out = {r.doc_id: r.cleaning for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not out[1].base_failed and not out[1].kept and out[1].n_removed_words == out[1].n_words == 64
    assert all(c.n_removed_words <= c.n_words for c in out.values())


def test_cleaning_removes_lines_and_rejects_documents(spark):
    # made-up words, so that nothing repeats
    prose = "\n".join(" ".join(f"word{i}{k}" for k in range(12)) + "." for i in range(8))
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, prose + "\n" + menu, "x"), (2, "\n".join([menu] * 12), "x"), (3, None, None), (4, "", "x"), (5, prose + "\n" + prose, "x"), (None, prose, "x")]
    out = clean_documents(spark.createDataFrame(rows, "doc_id long, text string, cleaning string")).collect()
    kept = {r.doc_id: r.cleaning.kept for r in out}
    assert kept == {1: True, 2: False, 3: False, 4: False, 5: False, None: True}
    by_id = {r.doc_id: r.cleaning for r in out}
    assert by_id[1].clean_text == prose and by_id[1].n_removed_lines == 1
    assert by_id[2].n_dup_lines == 11 and by_id[5].n_dup_lines == 8 and by_id[5].base_failed
    assert by_id[3].clean_text is None and by_id[3].n_words == 0 and by_id[4].clean_text == ""
    assert clean_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
