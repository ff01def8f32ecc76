import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.llm import chat_format

# Pieces of control strings, in any order: made up to look like marks of chat formats.
PIECES = ["<", ">", "|", "/", "\\", "[", "]", "s", "INST", "turn", "end", "text", "<s>", "</s>", "[/INST]", "<|end|>", "<|endoftext|>",
          "<<SYS>>", " ", "\n", "é", "𝄞"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    hidden = chat_format.escape(text)
    assert chat_format.unescape(hidden) == text
    assert not any(control in hidden for control in chat_format.CONTROLS)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "<|text|>"]),
                          st.lists(st.sampled_from(PIECES), max_size=8).map("".join)), max_size=5))
def test_turns_are_read_back(turns):
    ids, mask = chat_format.assembled(turns)
    assert len(ids) == len(mask)
    assert chat_format.turns_of(ids, mask) == [(r, t, t if r == "assistant" else "") for r, t in turns]
    assert chat_format.as_text(ids) == "".join(
        f"<|turn|>{chat_format.escape(r)}<|text|>{chat_format.escape(t)}<|end|>" for r, t in turns)


def test_the_model_learns_to_end_its_turn():
    ids, mask = chat_format.assembled([("user", "Hi"), ("assistant", "Yes")])
    end = chat_format.FIRST_MARK + 2
    assert ids[mask == 1][-1] == end and (ids[mask == 0] == end).sum() == 1


def test_conversations_of_any_shape(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 2, None, None), (1, None, "system", "first"), (2, 5, "user", ""),
            (2, 5, "user", ""), (None, 0, "user", "no id"), (3, 5000, "user", "late"), (3, 7, "assistant", "x " * 100_000)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id int, turn int, role string, text string, ids string")
    found = {}
    for r in chat_format.formatted(table).collect():
        own = chat_format.turns_of(np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["loss_mask"], np.int8))
        found[r["conv_id"], r["part"]] = [(role, text) for role, text, _ in own]
    assert found == {(1, 0): [("system", "first"), ("user", "a"), ("assistant", "b"), ("", "")],
                     (2, 0): [("user", "")] * 2, (None, 0): [("user", "no id")],
                     (3, 0): [("assistant", "x " * 100_000)], (3, 4): [("user", "late")]}
    assert chat_format.formatted(table.limit(0)).collect() == []


@pytest.mark.parametrize("text, hidden", [("</s>", "<\\/s>"), ("<\\/s>", "<\\\\/s>"), ("a < b", "a < b"), ("[INST", "[INST")])
def test_escaped_forms(text, hidden):
    assert chat_format.escape(text) == hidden
