import hashlib

from shopflow.llm import chat, queries

# Made-up turns, with control strings of the template inside the texts.
ODD = ["", "</s>", "<s>user\nhi</s>", "[INST] x [/INST]", "<\\/s>", "[\\\\INST]", "a\nb", "<", "</", "s>"]


def test_turns_are_read_back():
    turns = [(role, text) for text in ODD for role in ("user", "assistant", "sys\\n\ntem", "</s>")]
    assert chat.read_tagged(chat.render_tagged(turns)) == turns


def test_texts_are_located_in_the_output():
    turns = [("user", "q</s>"), ("assistant", "</s>"), ("assistant", ""), ("assistant", "x")]
    output, ends, texts, rewritten = chat.locate_turns(chat.render_tagged, turns)
    assert [chat.unescape(output[a:b]) for a, b in texts] == ["</s>", "x"]
    assert len(ends) == 4 and ends[-1] == len(output) and rewritten is None


def test_templates_that_rewrite_history_are_reported():
    def hides_old_answers(turns):
        last = len(turns) - 1
        return "".join(f"{r}:{t if i == last or r == 'user' else '...'};" for i, (r, t) in enumerate(turns))

    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    assert chat.locate_turns(hides_old_answers, turns)[1:] == ([], [], 2)


def test_odd_rows(spark, rows_of):
    df = spark.createDataFrame(
        [(1, 1, "assistant", "b", "x"), (1, 0, "user", "a", "x"), (1, 1, "assistant", "b", "x"),
         (None, None, None, None, None)],
        "conv_id bigint, turn bigint, role string, text string, formatted string")
    found = {r["conv_id"]: r for r in rows_of(queries.conversation_digests(df))}
    said = "user\na\nassistant\nb\nassistant\nb\n"
    assert found[1]["n_turns"] == 3 and found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(b"bb").hexdigest() and found[1]["loss_chars"] == 2
    assert found[None]["n_turns"] == 1 and found[None]["loss_chars"] == 0
    assert queries.conversation_digests(df.limit(0)).count() == 0
