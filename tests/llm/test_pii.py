"""Personal data against the plain patterns. All addresses, numbers and secrets here are made up."""

from __future__ import annotations

import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventhouse.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet=st.sampled_from("a_.-@+ ()0123456789٣é"), max_size=60) | st.lists(st.sampled_from(
    ["a@b.c", "x.y@z-1.com", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (234) 555-0100", ".", "@", " ", "é", "7"]), max_size=8).map("".join))
def test_fixed_patterns_match_the_plain_ones(text):
    assert pii.pattern_spans(text) == plain(text)


def test_long_runs_take_linear_time():
    start = time.process_time()
    weights = [0.0] * len(pii._inputs("name", (2, 2, 2, 0, 0)))
    for unit in ["a", "1", "1.", "a@", "+1", "1 ", "a.", "Alice ", "Alice-", "x@y.zz 212 555-0100 ", 'key="0a1b2c3d4e5f6a7b8c" 10.0.0.1 ']:
        pii.finder(weights)(unit * (1_200_000 // len(unit)) + " a@b")
    assert time.process_time() - start < 20


def test_votes_reveal_the_unreliable_labeler():
    rng = np.random.default_rng(0)
    truth = rng.random(20000) < 0.3
    votes = np.array([np.where(rng.random(20000) < right, truth, ~truth) for right in (0.95, 0.9, 0.65)]).T.astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    rates, share = pii.reliabilities(patterns, counts)
    assert np.allclose([rates[1, 0, 1], rates[1, 1, 1], rates[1, 2, 1]], [0.95, 0.9, 0.65], atol=0.05)
    assert all((s > 0.5) == (p[0] == p[1] == 1) for p, s in zip(patterns, share) if p[0] == p[1])


def test_secrets_are_added_and_clean_texts_left_alone(spark):
    key = "9f8b{:02d}6c1d2e3f4a5b6c7d8e"
    rows = [(i, f'some words then token = "{key.format(i)}" and more') for i in range(40)]
    rows += [(100 + i, f"release notes, version internationalization2{i} of the handbook") for i in range(40)]
    rows += [(200, None), (201, ""), (None, "write to a@b.example"), (202, "write to a@b.example"), (202, "write to a@b.example")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, spans int")
    got = pii.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        kinds = [s.kind for s in r.spans]
        assert kinds == (["secret"] if r.doc_id is not None and r.doc_id < 40 else ["email"] if r.doc_id in (None, 202) else []), r
    clean = pii.masked(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == 'some words then token = "<SECRET>" and more' and texts[202] == "write to <EMAIL>"
    assert (texts[200], texts[201], texts[100]) == (None, "", rows[40][1])
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def name_texts(rng, people, rows):
    """Made-up sentences, each with the names that it holds."""
    holds = ["a letter from {}, who lives nearby", "{} said that it was late", "dear {}, thank you", "we met {} on monday", "written by {} in spring"]
    without = ["we walked along {0} Street at noon", "the {0} Hospital is closed", "Read All About {0} Winter And The Long Night", "a dress in {1}",
               "the Winter Palace", "Winter Winter Winter {0} Winter", "nothing here"]
    out = []
    for _ in range(rows):
        given = people[rng.integers(len(people))]
        name = f"{given} {['Winter', 'Garrigue', 'Öztürk', 'Bell'][rng.integers(4)]}"
        if rng.random() < 0.5:
            out.append((holds[rng.integers(len(holds))].format(name), name))
        else:
            out.append((without[rng.integers(len(without))].format(given, given.lower()), None))
    return out


def test_names_are_found_in_held_out_sentences(spark):
    rng, given = np.random.default_rng(5), sorted(pii.GIVEN_NAMES)
    learnt, held_out = name_texts(rng, given[::2], 400), name_texts(rng, given[1::2], 400)
    weights = pii.train(spark.createDataFrame([(t,) for t, _ in learnt], "text string"))
    found = [[t[a:b] for kind, a, b in pii.finder(weights)(t) if kind == "name"] for t, _ in held_out]
    right = sum(f == [name] for f, (_, name) in zip(found, held_out) if name)
    assert right >= 0.95 * sum(name is not None for _, name in held_out)
    assert right >= 0.95 * sum(map(len, found))


def test_names_follow_the_gazetteer_given():
    spans = lambda text, given: [(text[a:b], votes[:3]) for kind, a, b, votes in pii.candidates(text, [], frozenset(given)) if kind == "name"]
    assert spans("by Anna Maria Bell and Zed Bell", ["Anna", "Maria"]) == [("Anna Maria Bell", (1, 1, 1))]
    assert spans("Dr Zed Bell, Zed", ["Zed"]) == [("Zed Bell", (1, 1, 1))]
    assert spans("on Zed Street", ["Zed"]) == [("Zed Street", (1, 0, 2))]
    assert spans("Anna", ["Anna"]) == []
