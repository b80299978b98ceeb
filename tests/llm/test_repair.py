import re
from itertools import product

import pytest

from shopflow.llm import queries, repair

DONE = re.compile(r"(s?(ua)+)?")


def every_repair(kinds: list[tuple[str, str]], most_inserts: int):
    """Cost and audit of each repair with few inserts, by trying all edits (role initial, fault)."""
    def extend(at, roles, cost, audit, inserts):
        if at == len(kinds) and DONE.fullmatch(roles):
            yield cost, audit
        if inserts < most_inserts:
            for role in "ua":
                yield from extend(at, roles + role, cost + 3, audit + "I", inserts + 1)
        if at < len(kinds):
            role, fault = kinds[at]
            yield from extend(at + 1, roles, cost + 4, audit + "D", inserts)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                yield from extend(at + 1, roles + role, cost + extra, audit + "K", inserts)
                for new in "ua":
                    yield from extend(at + 1, roles + new, cost + 3 + extra, audit + "R", inserts)
    return extend(0, "", 0, "", 0)


def test_short_conversations_equal_a_search_over_all_edits():
    kinds = [("s", ""), ("u", ""), ("a", ""), ("t", ""), ("u", "truncated"), ("a", "truncated"), ("u", "blank")]
    cases = [list(case) for length in range(5) for case in product(kinds, repeat=length)]
    strings = ["".join(repair.symbol(*kind) for kind in case) for case in cases]
    grammar = repair.Grammar(set(strings))
    for case, text in list(zip(cases, strings, strict=True))[::5]:
        assert grammar.repair(text) == min(every_repair(case, 3)), text


def test_result_does_not_depend_on_the_grammar():
    texts = ["suaua" * 40, "uuaa-" * 33, "aUaSo" * 21 + "u", "su" + "ua" * 500]
    shared = repair.Grammar(set(texts))
    assert any(len(rope) < 20 for rope in shared.short.values())
    for text in texts:
        assert shared.repair(text) == repair.Grammar({text}).repair(text)
    assert repair.Grammar({"ua" * 30_000}).repair("ua" * 30_000) == (0, "K" * 60_000)


@pytest.fixture
def repaired(spark):
    # Turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 5, "assistant", "Well, "),
        (3, None, None, None), (3, None, "user", " \t"),
        (4, 1, "user", "One."), (4, 2, "user", "Two!"),
        (5, 1, "tool", "It is 5."),
        (6, 0, "assistant", "Yes.\n"), (6, 1, "unknown", "No?"), (6, 2, "assistant", "word. " * 20_000),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id bigint, turn bigint, role string, text string, in0 string")
    return {r.conv_id: r for r in repair.repair_conversations(turns).collect()}


def test_faults_and_edits(repaired):
    def counts(i):
        r = repaired[i]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    assert counts(1) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(2) == (4, 0, 1, 1, 1, 7, "KDK")
    assert counts(3) == (0, 2, 0, 0, 1, 8, "DD")
    assert counts(4) == (0, 0, 0, 0, 1, 3, "KR")
    assert counts(5) == (0, 0, 0, 0, 0, 4, "D")
    assert counts(6) == (0, 0, 0, 0, 0, 3, "IKKK")


def test_repaired_turns(repaired):
    assert [(t.role, t.text) for t in repaired[4].repaired] == [("user", "One."), ("assistant", "Two!")]
    assert [t.role for t in repaired[6].repaired] == ["user", "assistant", "unknown", "assistant"]
    assert repaired[3].repaired == [] and len(repaired[6].repaired[3].text) == 120_000


def test_conversations_without_turns_are_reported(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair.repair_conversations(turns).count() == 0
    (row,) = queries.repair_report(turns, spark.createDataFrame([(7,), (7,)], "conv_id bigint")).collect()
    assert row.cost == row.gaps == 0 and row.audit == "" and row.repaired_sha256.startswith("e3b0c442")
