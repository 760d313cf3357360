import random

from eventhouse.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_machines_give_every_pair_once():
    draw = random.Random(3)
    for _ in range(200):
        words = sorted({"".join(draw.choices("abé", k=draw.randint(0, 5))) for _ in range(draw.randint(1, 25))})
        machines = spelling.Machines()
        found = [tuple(sorted((words[i], words[j]))) for i, j in machines.near(machines.acceptor(words))]
        assert sorted(found) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_near_words_equal_brute_force_however_partitions_are_cut(spark):
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abc", k=draw.randint(1, 7))) for _ in range(300)} | {"x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149})
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    want = sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))
    for most in (5_000, 3):
        found = spelling.near_words(vocabulary, most).collect()
        assert sorted(tuple(sorted((r.a, r.b))) for r in found) == want
        assert all(words[r.n_a] == r.a and words[r.n_b] == r.b for r in found)


def test_forms_and_roots(spark):
    # made-up misspellings
    counts = {"garden": 40, "gardan": 9, "gaardan": 4, "gardens": 40, "window": 3, "wimdow": 2, "lamp": 99, "colour": 8, "colours": 8, "kolours": 4}
    rows = [(i, w, "x") for w, n in counts.items() for i in range(n)] + [(0, None, "x")] * 5
    found = {r.word: tuple(r)[1:] for r in spelling.variants(spark.createDataFrame(rows, "n int, word string, form string")).collect()}
    assert found == {
        "garden": (None, "garden", 40, 2, None), "gardens": (None, "gardens", 40, 1, None),
        "gardan": ("garden", "garden", 9, 2, 40), "gaardan": ("gardan", "garden", 4, 1, 9), "window": (None, "window", 3, 0, None),
        "colour": (None, "colour", 8, 1, None), "colours": (None, "colours", 8, 2, None), "kolours": ("colours", "colours", 4, 1, 8)}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Élan VITAL, l'été\nÉlan"), (1, ""), (2, None), (3, "42 _")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.words_of(docs).collect()) == sorted(["Élan", "vital", "l", "été", "Élan"])
    assert spelling.variants(spelling.words_of(docs.limit(0))).collect() == []
