"""Line-first cleaning: judge every line by rules, remove the failing ones, then judge the document.

A document is rejected when too much of it was removed, when it is too short, or when most of
its words stand in repeated passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.grams import SPACE, text_bytes, window_hashes, word_hashes

#: A document keeps its place only with this many words.
MIN_WORDS = 50
#: Largest share, in percent, of words that stand in repeated three-word passages.
MAX_REPEATED = 50
#: Largest share, in percent, of words on removed lines.
MAX_REMOVED = 30

#: Texts held as Python objects at a time.
TEXTS_AT_ONCE = 500

#: Characters that mark up rather than write.
SYMBOLS = b"#*$%&|<>"
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True

_MARKS = re.compile(r"[#*$%&<>{}\[\]=~^\\]|!!|\?\?")
_SEPARATORS = re.compile(r"[|»›•·]| > ")

#: So many labels in succession are a menu.
MENU_LINES = 5
#: A label has at most so many words and characters, starts with a letter or digit and has no punctuation of sentences or code.
LABEL_WORDS, LABEL_CHARS = 4, 30
_PUNCTUATED = re.compile(r"""[.,:;!?…"()\[\]{}<>=|#*$%@\\。、，：；！？।؟،؛]""")

#: Phrases of notices, in lower case; only lines of up to NOTICE_WORDS words are searched.
NOTICES = (
    "uses cookies", "use cookies", "cookie policy", "privacy policy", "terms of use", "terms of service", "all rights reserved", "enable javascript", "javascript is disabled", "lorem ipsum",
    "verwendet cookies", "datenschutzerklärung", "nutzungsbedingungen", "alle rechte vorbehalten",
    "utilise des cookies", "politique de confidentialité", "conditions d'utilisation", "tous droits réservés",
    "utiliza cookies", "política de privacidad", "términos de uso", "todos los derechos reservados",
    "política de privacidade", "todos os direitos reservados", "informativa sulla privacy", "tutti i diritti riservati",
    "alle rechten voorbehouden", "wszelkie prawa zastrzeżone", "все права защищены", "版权所有", "隐私政策", "プライバシーポリシー",
)
NOTICE_WORDS = 25
#: Calls to the reader, which sentences may hold too: they count only where a short line starts with one.
CALLS = ("accept cookies", "accept all cookies", "sign in to", "log in to", "subscribe to our newsletter", "click here to", "back to top", "skip to content", "©")


def _words(line: str) -> list[bytes]:
    """The words as everywhere here: only ASCII white space parts them."""
    return line.encode("utf-8", "replace").split()


def line_fault(line: str) -> str | None:
    """Name of the rule that the line fails by itself, or None; a line without words passes."""
    words = _words(line)
    n = len(words)
    if not n:
        return None
    if n >= 3 and 4 * len(_MARKS.findall(line)) > n:
        return "punctuation"
    if len(_SEPARATORS.findall(line)) > max(2, n // 5):
        return "navigation"
    if n >= 8 and 10 * sum(map(bytes.__eq__, words, words[1:])) > 3 * n:
        return "repetition"
    if n >= 8 and line.isupper():
        return "shouting"
    if n <= NOTICE_WORDS:
        lowered = line.lower().strip()
        if lowered.startswith(CALLS) or any(phrase in lowered for phrase in NOTICES):
            return "notice"
    return None


def _is_label(line: str) -> bool:
    line = line.strip()
    return len(line) <= LABEL_CHARS and line[:1].isalnum() and len(_words(line)) <= LABEL_WORDS and not _PUNCTUATED.search(line)


def line_faults(lines: list[str]) -> list[str | None]:
    """For each line of a text the rule that it fails, or None.

    Besides the rules for single lines, MENU_LINES or more labels in succession are navigation in
    any language; lines without words between them don't part them.
    """
    faults = [line_fault(line) for line in lines]
    menu: list[int] = []
    for i, line in enumerate([*lines, "."]):
        if _is_label(line):
            menu.append(i)
        elif _words(line):
            if len(menu) >= MENU_LINES:
                for k in menu:
                    faults[k] = faults[k] or "navigation"
            menu = []
    return faults


def text_measures(text: np.ndarray) -> tuple[int, int, int, int]:
    """n_words, word_chars, n_symbols and n_repeat_words of a text's UTF-8 bytes."""
    words = word_hashes(text)
    repeated = 0
    windows = window_hashes(words, 3)
    if len(windows):
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        if same.any():
            often = np.zeros(len(windows), bool)
            often[order[1:][same]] = often[order[:-1][same]] = True
            covered = np.zeros(len(words), bool)
            for i in range(3):
                covered[i : i + len(often)] |= often
            repeated = int(covered.sum())
    return len(words), int((~SPACE[text] & (text & 0xC0 != 0x80)).sum()), int(_SYMBOL[text].sum()), repeated


def clean_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``cleaning``, a struct of the measures, the verdict and the cleaned text.

    Fields: n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in three-word passages that occur again in the text),
    base_failed, n_removed_lines, n_removed_words, kept, and clean_text (the lines that passed).
    Null and empty texts have zero words and are not kept; a null text stays null.  All columns
    pass through untouched; one named ``cleaning`` is replaced.
    """
    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "n_removed_lines long, n_removed_words long, kept boolean, clean_text string"
    )

    @F.arrow_udf(fields)
    def judged(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [batch.slice(i, TEXTS_AT_ONCE) for i in range(0, max(1, len(batch)), TEXTS_AT_ONCE)]
            yield pa.concat_arrays(
                [pa.array([_judge(raw, valid) for raw, valid in zip(text_bytes(p), p.is_valid().to_pylist())], _judged_type()) for p in parts]
            )

    # Spark would judge every text again for each filter on the verdict if it took this for a plain function.
    return docs.withColumn("cleaning", judged.asNondeterministic()(F.col(text_column)))


def _judged_type() -> pa.DataType:
    numbers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return pa.struct(
        [(n, pa.int64()) for n in numbers]
        + [("base_failed", pa.bool_()), ("n_removed_lines", pa.int64()), ("n_removed_words", pa.int64()), ("kept", pa.bool_()), ("clean_text", pa.string())]
    )


def _judge(raw: np.ndarray, valid: bool) -> dict:
    n_words, word_chars, n_symbols, repeated = text_measures(raw)
    lines = raw.tobytes().decode("utf-8", "replace").split("\n")
    filled = [x for x in lines if x.strip(" \t\v\f\r")]
    passed, removed = [], 0
    for line, fault in zip(lines, line_faults(lines)):
        if fault:
            removed += len(_words(line))
        else:
            passed.append(line)
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED * n_words
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": len(filled) - len(set(filled)), "n_repeat_words": repeated, "base_failed": failed,
        "n_removed_lines": len(lines) - len(passed), "n_removed_words": removed,
        "kept": not failed and 100 * removed <= MAX_REMOVED * n_words, "clean_text": "\n".join(passed) if valid else None,
    }
