import pytest

from shopflow.llm import decontaminate

# Made-up questions; copies put new names, numbers and units in the same places.
QUESTION = ("On the way to market young Mary buys 12 apples for 3 dollars each and gives Mary's friend 12 pears. "
            "How many coins does she keep at the end?")
COPIED = QUESTION.replace("Mary", "Peter").replace("12", "47").replace("3 dollars", "8 euros")
# One number gets two new values; then no repeated name or number is replaced alike.
TWO_PARTS = COPIED.replace("47 pears", "99 pears")
MUDDLED = TWO_PARTS.replace("Peter's", "Anna's")
RUSSIAN = ("Утром Мария купила 5 яблок и съела 2 яблока, сколько яблок осталось в корзине")
PLAIN = "rivers carry sand from distant hills towards quiet seas where it settles slowly over long ages"


@pytest.fixture(params=[200_000, 0], ids=["broadcast", "shuffled"])
def benchmark(spark, request, monkeypatch):
    limit = request.param
    monkeypatch.setattr(decontaminate, "small_side",
                        lambda df: df if limit == 0 else df.hint("broadcast"))
    return spark.createDataFrame([(1, QUESTION, "x"), (2, PLAIN, "x"), (3, None, "x"), (4, "too short", "x")],
                                 "item_id bigint, text string, words string")


def test_leaks_with_new_values_are_found(spark, benchmark):
    words = PLAIN.split()
    texts = [f"before this. {QUESTION} after", f"nothing new here {COPIED}", MUDDLED, "+++ ".join(PLAIN.upper().split()),
             " ".join(words[:7]) + " into other lands and never come back to where they began", None, "", "rivers",
             (PLAIN + ". ") * 300, " ".join(reversed(words)), TWO_PARTS]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, item string")
    found = {r.doc_id: r["items"] for r in decontaminate.find_leaks(df, benchmark).collect()}
    assert found == {0: [1], 1: [1], 3: [2], 8: [2], 10: [1]}


def test_empty_tables(spark, benchmark):
    df = spark.createDataFrame([(1, QUESTION)], "doc_id bigint, text string")
    assert decontaminate.find_leaks(df.limit(0), benchmark).count() == 0
    assert decontaminate.find_leaks(df, benchmark.limit(0)).count() == 0


# Made-up questions with names at sentence starts, and items that are short or mostly numbers.
TOM = "Tom has 5 apples. Tom eats 2 apples. Tom buys 4 more apples. How many apples does Tom have now?"
SHORT = "What is 12 times 7?"
NUMBERS = "Add 3 7 12 19 25 31 48 57 and 66"


def test_copies_in_any_case_and_short_items_are_found(spark, benchmark):
    items = spark.createDataFrame([(1, QUESTION), (5, TOM), (6, SHORT), (7, NUMBERS)], "item_id bigint, text string")
    texts = [QUESTION.lower(), QUESTION.upper(), TOM.replace("Tom", "Anna").replace("5", "9"), "so " + SHORT.lower(),
             "What is 13 times 7?", f"Now: {NUMBERS}.", NUMBERS.replace("1", "2")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r["items"] for r in decontaminate.find_leaks(df, items).collect()}
    assert found == {0: [1], 1: [1], 2: [5], 3: [6], 5: [7]}


def test_names_in_other_alphabets_are_placeholders(spark, benchmark):
    items = spark.createDataFrame([(1, RUSSIAN)], "item_id bigint, text string")
    copy = RUSSIAN.replace("Мария", "Ольга").replace("5", "9")
    df = spark.createDataFrame([(1, copy), (2, copy.lower()[::-1])], "doc_id bigint, text string")
    assert [r.doc_id for r in decontaminate.find_leaks(df, items).collect()] == [1]
