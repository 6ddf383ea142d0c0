"""Line dedup, languages, personal data and edit fingerprints on small made-up texts."""

from __future__ import annotations

import random
import re

from tickforge.llm.edit_fingerprints import edit_fingerprint, fingerprint_of, likeness, near_text_groups
from tickforge.llm.languages import language_samples, with_languages
from tickforge.llm.line_dedup import drop_repeated_lines, mark_repeated_lines
from tickforge.llm.personal_data import certain_spans, find_personal_data, redact

DOCS = "doc_id long, text string, doc string, kept int, lang string"


def table(spark, texts, langs=None):
    return spark.createDataFrame([(i + 1, text, "x", 1, langs[i] if langs else None) for i, text in enumerate(texts)], DOCS)


def test_lines_in_three_documents_stay_in_the_last(spark):
    line = "This line is repeated in many documents"
    texts = [f"{line}\na", f" {line.upper()}\t\nb\n{line}", f"c\n{line}", None, "", "short\nshort", "short", "short", "only in two documents, this", "only in two documents, this"]
    rows = {r.doc.doc_id: r for r in mark_repeated_lines(table(spark, texts)).collect()}
    assert [(rows[i + 1].kept, rows[i + 1].n_lines, rows[i + 1].n_dropped) for i in range(len(texts))] == [
        ("a", 2, 1), ("b", 3, 2), (texts[2], 2, 0), ("", 1, 0), ("", 1, 0), (texts[5], 2, 0), ("short", 1, 0), ("short", 1, 0),
        (texts[8], 1, 0), (texts[9], 1, 0)]
    shorter = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert shorter[1].text == "a" and shorter[4].text is None and shorter[1].doc == "x" and shorter[1].kept == 1
    assert mark_repeated_lines(table(spark, [])).count() == 0


def test_repeated_lines_equal_a_plain_count(spark):
    rng = random.Random(6)
    # Made-up lines, drawn so that some are in most documents and many in one to four; ids repeat, and one is missing.
    pool = [f"line number {i} of the pool, long enough" for i in range(120)] + ["short", ""]
    docs = [(rng.choice([None, *range(40), 2**62]) if i % 9 == 0 else i * 7, "\n".join(
        rng.choice(pool[:3] if rng.random() < 0.2 else pool) for _ in range(rng.randint(1, 8)))) for i in range(150)]
    docs += docs[:5]
    holders = {}
    for doc_id, text in docs:
        for line in text.split("\n"):
            holders.setdefault(line, set()).add(-1 if doc_id is None else doc_id)

    def left(doc_id, text):
        doc_id = -1 if doc_id is None else doc_id
        return "\n".join(x for x in text.split("\n") if len(x) < 20 or len(holders[x]) < 3 or max(holders[x]) == doc_id)

    rows = mark_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).select("doc.*", "kept").collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1], row[2])
    assert sorted(map(tuple, rows), key=key) == sorted(((*doc, left(*doc)) for doc in docs), key=key)


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    syllables = {"aa": ["th", "ing", "er", "on", "ly"], "bb": ["eau", "que", "ch", "oi", "ré"], "cc": ["sch", "ung", "ver", "ß", "zu"]}

    def text(lang, size):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(size))

    langs = [rng.choice("abc") * 2 for _ in range(90)]
    samples = language_samples(table(spark, [text(x, 60) for x in langs], langs))
    assert sorted(samples) == ["aa", "bb", "cc"]
    texts = [text(x, rng.choice([8, 50, 3000])) for x in langs]
    found = with_languages(table(spark, texts + [None, "", "12 ! ½²①"]), samples).orderBy("doc.doc_id").collect()
    assert sum(r.lang_pred == x for r, x in zip(found, langs)) >= 88
    assert [(r.lang_pred, r.score, r.accepted) for r in found[90:]] == [("und", 0.0, False)] * 3
    assert [r.lang_pred for r in with_languages(table(spark, ["abc"]), {}).collect()] == ["und"]


def plain_spans(text):
    """The certain formats by regular expressions alone."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and checks(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def test_certain_formats_equal_plain_patterns():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices("a1234567890@..+-  ()%é\n4", k=rng.randint(0, 60)))
        assert certain_spans(text) == plain_spans(text)
    assert certain_spans("0" * 5000 + "1.1.1.1") == [(0, 1, 5007)]


def test_look_alikes_are_found_too(spark):
    # All numbers and addresses are made up.
    rng = random.Random(4)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    texts = [f"call +1 {number()} now" for _ in range(300)] + [f"part {rng.randint(10**6, 10**7)} of it" for _ in range(300)]
    texts += [f"call 1 {number()} now" for _ in range(5)] + [None, "", "x" * 50_000, "1" * 50_000, "@" * 5000]
    rows = {r.doc_id: r for r in find_personal_data(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert all(len(rows[i + 1].certain) == 1 for i in range(300))
    assert not any(rows[i + 1].spans for i in range(300, 600))
    assert all(len(rows[i + 1].spans) == 1 and not rows[i + 1].certain for i in range(600, 605))
    assert redact(texts[600], rows[601].spans) == "call <phone> now"
    assert find_personal_data(table(spark, [])).count() == 0


def test_look_alikes_may_be_as_common_as_certain_formats(spark):
    # All numbers are made up.
    rng = random.Random(8)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    others = [lambda: f"part {rng.randint(10**6, 10**7)} of it", lambda: f"on 2024-0{rng.randint(1, 9)}-17 12 of them",
              lambda: f"version 10.0.{rng.randint(10000, 99999)}.1288 is out"]
    texts = [f"call +1 {number()} now" for _ in range(300)] + [f"call 1 {number()} now" for _ in range(300)]
    texts += [others[i % 3]() for i in range(300)]
    rows = {r.doc_id: r for r in find_personal_data(table(spark, texts)).collect()}
    assert [redact(texts[i], rows[i + 1].spans) for i in range(300, 600)] == ["call <phone> now"] * 300
    assert not any(rows[i + 1].spans for i in range(600, 900))


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    base = "".join(rng.choices("abcdefgh é", k=3000))
    near = base[:700] + "xy" + base[701:]
    other = "".join(rng.choices("abcdefgh é", k=3000))
    rows = spark.createDataFrame([(base, base), (base, near), (base, other), ("", ""), ("", "a"), (None, "")], "a string, b string")
    same, edited, apart, empty, one, missing = [
        r[0] for r in rows.coalesce(1).select(likeness(edit_fingerprint("a"), edit_fingerprint("b"))).collect()]
    assert same == empty == missing == 1 and one == 0
    assert edited > 0.8 and apart < 0.35
    assert fingerprint_of(base * 60) == fingerprint_of(base * 60)
    groups = {r.doc_id: r.group_id for r in near_text_groups(table(spark, [other, base, near[:2990], base, None, "", "a"])).collect()}
    assert groups[2] == groups[4] == 2 and groups[1] == 1 and groups[5] == groups[6] == 5 and groups[7] == 7
