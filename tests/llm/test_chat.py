"""Chat formatting: exact round trips, and templates that rewrite what they said before."""

from __future__ import annotations

import hashlib
import random

from popflow.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def test_escaped_texts_come_back():
    rng = random.Random(1)
    parts = ["<|end|>", "<|", "|>", "\\", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<", "[", "a", "\n", "é"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(8)))
        assert chat.unescape(chat.escape(text)) == text
        assert not chat._CONTROL.search(chat.escape(text))
        assert chat.read_piece(chat.marked_turns([{"role": "user", "text": chat.escape(text)}])) == [("user", text)]


def test_digests_of_what_was_formatted(spark):
    # Turns made up for the test, some with control strings and some missing.
    rng = random.Random(2)
    said = ["<|end|>\n<|turn|>", "</s>[INST] ok [/INST]", "plain", "", None, "two\nlines \\"]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(said)) for c in range(20) for t in range(c * 4)]
    rows.append((None, None, None, None))
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()}
    assert len(found) == 20
    for conv, r in found.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_a_template_that_rewrites_is_noticed(spark):
    def latest_marked(turns):
        return "".join(("*" if i == len(turns) - 1 else "") + t["role"] + ":" + t["text"] + ";" for i, t in enumerate(turns))

    rows = [(1, i, "user", f"text {i}") for i in range(3)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), latest_marked).orderBy("turn").collect()
    assert [r.rewritten > 0 for r in formatted] == [False, True, True]
    assert all(r.piece[r.text_start - r.piece_start : r.text_end - r.piece_start] == f"text {i}" for i, r in enumerate(formatted))


def test_a_template_is_given_the_whole_of_a_long_conversation(spark):
    def system_in_last_question(turns):
        system = "".join(t["text"] for t in turns if t["role"] == "system")
        said = [t for t in turns if t["role"] != "system"]
        assert all(t["role"] == ("user", "assistant")[i % 2] for i, t in enumerate(said))
        last = max((i for i, t in enumerate(said) if t["role"] == "user"), default=None)
        return "".join(f"{t['role']}: {system + ' ' if i == last else ''}{t['text']};" for i, t in enumerate(said))

    # Turns made up for the test.
    rows = [(1, 0, "system", "be brief")] + [(1, i, ("assistant", "user")[i % 2], f"text {i}") for i in range(1, 41)]
    out = ""
    for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA), system_in_last_question).orderBy("turn").collect():
        out = out[: len(out) - r.rewritten] + r.piece
    assert out == system_in_last_question([{"role": role, "text": text} for _, _, role, text in rows])


def test_short_texts_are_placed_exactly(spark):
    def latest_first(turns):
        return "text|" + "".join(f"<t>{t['role']}|text: {t['text']}</t>|" for t in reversed(turns))

    # Turns made up for the test; their texts occur in the markup too.
    said = ["t", "text", "|", "", "turn", "assistant", "<", "t"]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(said)]
    conversation = spark.createDataFrame(rows, SCHEMA)
    for template in (chat.marked_turns, latest_first):
        for i, r in enumerate(chat.format_conversations(conversation, template).orderBy("turn").collect()):
            turns = [{"role": role, "text": text} for _, _, role, text in rows[: i + 1]]
            opening = "<|text|>" if template is chat.marked_turns else "|text: "
            begin = (template(turns).rfind if template is chat.marked_turns else template(turns).find)(opening) + len(opening)
            assert (r.text_start, r.text_end) == (begin, begin + len(said[i])) and r.text_start >= r.piece_start


def test_no_conversations(spark):
    assert chat.conversation_digests(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
