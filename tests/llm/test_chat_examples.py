import hashlib
import itertools

from topicgrid.llm.chat_examples import example_digests, training_examples

TURNS = "conv_id long, turn long, role string, text string"
#: Made-up turns that imitate the template's own control strings.
ODD = ["", None, "</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s> \\", "<", "[", "<\\INST]", "[\\s>", "<s", "[[INST]]", "<</s>>", "$1 \\$", "a\nb", "\U0001f600 é"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_and_loss(spark):
    rows = [(k, 0, "user", a) for k, a in enumerate(ODD)] + [(k, 1, "assistant", b) for k, b in enumerate(reversed(ODD))]
    rows += [(99, n, role, text) for n, (role, text) in enumerate(itertools.product(
        ["system", "assistant", "</s>", None], ODD))]
    examples = training_examples(spark.createDataFrame(rows, TURNS).repartition(4))
    found = {r.conv_id: r for r in example_digests(examples).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda r: r[:2]) if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), sha(loss))


def test_one_example_for_each_reply(spark):
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "a"), (1, 2, "user", "r"), (1, 3, "assistant", "b"), (1, 4, "user", "s")]
    made = training_examples(spark.createDataFrame(rows, TURNS)).orderBy("example").collect()
    assert [r.text[r.loss_start:r.loss_end] for r in made] == ["a", "b", ""]
    assert made[0].text == "<s>[INST]user[/INST]q</s><s>[INST]assistant[/INST]a</s>"
    assert training_examples(spark.createDataFrame([], TURNS)).count() == 0
