import random

import pytest

from shopflow.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_words(seed: int, count: int, letters: str = "abé") -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(6, 10))) for _ in range(count)})


def test_bit_sets_find_all_near_pairs():
    words = made_words(1, 500)
    queries = made_words(2, 200) + ["x", "abé" * 9, ""]
    query, word = spelling.near_pairs(queries, words)
    found = sorted(zip(query.tolist(), word.tolist(), strict=True))
    assert found == [(i, j) for i, q in enumerate(queries) for j, w in enumerate(words) if one_edit_apart(q, w)]
    assert len(found) > 100


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit_apart(word, other))
        if near and -near[0][0] >= 5 * n:
            forms[word] = near[0][1]
        rows[word] = (n, len(near))
    def root(word):
        return root(forms[word]) if word in forms else word
    return {w: (forms.get(w), root(w), *rows[w], counts.get(forms.get(w))) for w in counts}


@pytest.mark.parametrize("divided", [spelling.DIVIDED, 20])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, divided):
    monkeypatch.setattr(spelling, "DIVIDED", divided)
    monkeypatch.setattr(spelling, "PACK", 50)
    rng = random.Random(3)
    counts = {word: rng.choice((2, 5, 7, 30, 40, 200, 1500)) for word in made_words(4, 300, "abcé")}
    counts |= {"zzzzzz": 1500, "zzzzzy": 200, "zzzzyy": 30, "zzzyyy": 5}  # each is a form of the next
    texts = [" ".join([word] * n).replace("a", rng.choice("aA")) for word, n in counts.items()]
    texts += [None, "", "short 123 _?", "É" * 9]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(df).collect()}
    assert rows == brute_force({w: n for w, n in counts.items() if n >= 5})
    assert any(form and form != root for form, root, *_ in rows.values())


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
