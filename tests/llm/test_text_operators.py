"""Corpus operators against plain Python, over texts made up for the test, odd rows included."""

from __future__ import annotations

import random
import re

from lunchlens.llm import decontamination, line_dedup, personal_data, quality_rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def table(spark):
    rng = random.Random(5)
    lines = [" ".join(rng.choice(["Éa", "the", "of", "x1", "Ab"]) for _ in range(rng.choice([0, 1, 4, 9, 14]))) for _ in range(25)]
    rows = [(i, rng.choice(["\n", " \n\t"]).join(rng.choice(lines) for _ in range(rng.randrange(9))), i) for i in range(80)]
    rows += [(900, None, 0), (901, "", 0), (902, "\n\n", 0)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(4)


def test_shared_lines(spark):
    rows, docs = table(spark)
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate(LOWER)
    held = {}
    for i, text, _ in rows:
        for line in set(map(key, (text or "").split("\n"))):
            held.setdefault(line, []).append(i)
    keep = lambda i, line: len(key(line)) < 20 or len(held[key(line)]) < 3 or i == max(held[key(line)])
    want = {i: "\n".join(x for x in (text or "").split("\n") if keep(i, x)) for i, text, _ in rows}
    assert {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()} == want


def test_benchmark_words(spark):
    rows, docs = table(spark)
    words = {i: WORD.findall((text or "").translate(LOWER)) for i, text, _ in rows}
    items = [(1, rows[3][1]), (2, "of The"), (3, None), (4, " ".join(max(words.values(), key=len)[2:14]))]
    want = {}
    for i, own in words.items():
        hit, found = set(), set()
        for item, text in items:
            terms = WORD.findall((text or "").translate(LOWER))
            for s in range(max(1, len(terms) - 9) if terms else 0):
                run = terms[s : s + 10]
                for at in range(len(own) - len(run) + 1):
                    if own[at : at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        found.add(item)
        want[i] = (len(own), len(hit), found)
    got = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in got} == want


def test_benchmark_passages_with_one_word_changed_added_or_dropped(spark):
    rng = random.Random(6)
    passage = [f"w{i}" for i in range(30)]
    changed = [w if i % 10 != 4 else "other" for i, w in enumerate(passage)]
    added = [x for i, w in enumerate(passage) for x in ([w, "more"] if i % 9 == 4 else [w])]
    dropped = [w for i, w in enumerate(passage) if i % 10 != 4]
    texts = [passage, changed, added, dropped, passage[1:10], passage[:9], passage[:8], passage[::2], passage[::-1]]
    texts += [[rng.choice("abc") for _ in range(rng.randrange(40))] for _ in range(60)]
    items = [passage, list("abcabcabcab"), list("aabbccaabbcc"), list("abc"), [*passage[:5], "unheard", *passage[6:10]]]

    def near(own, run):
        cut = lambda words: {tuple(words[:i] + words[i + 1 :]) for i in range(len(words))}
        pieces = lambda n: [own[i : i + n] for i in range(len(own) - n + 1)]
        differs = lambda piece: sum(a != b for a, b in zip(piece, run, strict=True))
        return any(tuple(p) in cut(run) for p in pieces(9)) or any(tuple(run) in cut(p) for p in pieces(11)) or any(differs(p) <= 1 for p in pieces(10))

    want = {}
    for i, own in enumerate(texts):
        runs = {k: [item[s : s + 10] for s in range(max(1, len(item) - 9))] for k, item in enumerate(items)}
        exact = {k for k in runs if any(own[s : s + len(run)] == run for run in runs[k] for s in range(len(own)))}
        want[i] = exact, {k for k in runs if any(len(run) == 10 and near(own, run) for run in runs[k])} - exact
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: (set(r["items"]), set(r.near_items)) for r in decontamination.find_benchmark_text(docs, benchmark, near=True).collect()}
    assert got == want
    assert all(0 in want[i][1] for i in (1, 2, 3, 4, 5)) and 0 not in want[6][1]


def test_text_statistics(spark):
    rows, _ = table(spark)
    texts = [(text or "") + extra for _, text, _ in rows for extra in ("", " a#b c a#b c a#b c", "\nx  \nx  \n \n ")]
    counts, _ = quality_rules.text_statistics([t.encode() for t in texts])
    for text, got in zip(texts, counts.tolist(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        filled = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert got == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(repeated)]


def test_personal_data_equals_the_plain_patterns():
    rng = random.Random(8)
    parts = ["a.b@c.de", "@", "x_", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (234) 555-0100", ".", " ", "9", "-", "é", "a@b@c.d.e"]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda s: re.sub("[^0-9]", "", s)
    passes = {
        "email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 12 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s)), "phone": lambda s: 9 <= len(digits(s)) <= 15,
    }
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        want = {(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if passes[k](m[0])}
        assert {s[:3] for s in personal_data.find_spans(text) if s[0] in plain} == want
    assert personal_data.mod97("GB82WEST12345698765432") and not personal_data.mod97("GB82WEST12345698765433")


def test_account_numbers_end_where_their_country_says():
    number, spaced = "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"  # an example number for the test, no real account
    for text, want in {
        f"IBAN {spaced} BIC COBADEFFXXX": [spaced], f"{number} EUR 100": [number], f"{spaced} {number}": [spaced, number],
        f"AB12 {spaced}.": [spaced], f"{number}7": [], f"x{number}": [], "DE89370400440532013001 EUR": [], f"{number}é": [number],
    }.items():
        assert [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"] == want, text


def test_weak_forms_need_a_word_that_tells_what_they_are(spark):
    # made-up numbers for the test
    texts = {
        "Call 040 123 4567 today": ["local_phone"], "Room 040 123 4567": [], "hotel 040 123 4567": [],
        "born 1.2.1980 in Oulu": ["birth_date"], "menu of 1.2.1980": [], "passport: AB1234567": ["identity"], "part AB1234567": [],
    }
    for text, want in texts.items():
        assert [kind for kind, *_ in personal_data.find_spans(text)] == want, text
    rows = [(1, None, 5), (1, None, 5), (2, "", 5), (3, "Call 040 123 4567", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    assert [len(r.spans) for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()] == [0, 0, 0, 1]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
