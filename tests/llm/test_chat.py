"""Test that chat formatting and parsing round-trip for arbitrary content. All data is synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from halfstar.llm.chat import format_chats, parse_chats
from halfstar.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from halfstar.llm.queries import chat_report
from halfstar.llm.tables import read_table
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, get_executed_plan

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
NAMED_ROLES_TEMPLATE = ChatTemplate(("<|start|>", "<|sep|>", "<|end|>"))


def reference_turns(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in chats.items()
    }


def reference_format(turns, template):
    def escape(text):
        for marker in template.control_strings:
            bracket = re.escape(marker[0])
            rest = re.escape(marker[1:])
            text = re.sub(rf"{bracket}(?=\\*{rest})", r"\g<0>\\", text)
        return text

    prefix, separator, suffix = template.any_role
    return "".join(
        escape(text).join(
            template.roles.get(role, (prefix + escape(role) + separator, suffix))
        )
        for role, text in turns
    )


def reference_report(rows):
    for conv_id, turns in reference_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        n_chars = len(reference_format(turns, INSTRUCTION_TEMPLATE))
        yield conv_id, len(turns), turns_hash, len(loss_text), loss_hash, n_chars


def test_only_conflicting_turns_are_escaped(spark):
    rows = [(1, 1, "assistant", "🙂</s>[INST]"), (1, 0, "user", r"a\b [x]")]
    rows.append((1, 2, "tool", r"<\s>"))
    (chat,) = parse_chats(format_chats(documents(spark, rows, TURN_SCHEMA))).collect()
    expected = r"[INST]a\b [x][/INST]<s>🙂<\/s>[\INST]</s>[ROLE]tool[TURN]<\\s>[/TURN]"
    assert (chat.formatted, chat.loss_mask, chat.n_escaped) == (expected, [(23, 13)], 2)
    assert chat.loss_text == "🙂</s>[INST]" and chat.turns == reference_turns(rows)[1]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, NAMED_ROLES_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    markers = template.control_strings
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        *"<[<[\\\\\n é$",
        "<\\",
        "[\\\\",
        "\r",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    roles = ["user", "assistant", "system"]
    rows = [
        (i % 300, i, rng.choice([*roles, random_text()]), random_text())
        for i in range(2000)
    ]
    chats = parse_chats(
        format_chats(documents(spark, rows, TURN_SCHEMA), template), template
    ).collect()
    assert {chat.conv_id: chat.turns for chat in chats} == reference_turns(rows)
    for chat in chats:
        assert chat.formatted == reference_format(chat.turns, template)
        assert chat.loss_text == "".join(
            text for role, text in chat.turns if role == "assistant"
        )


def test_edge_case_rows_match_reference(spark):
    roles = ["assistant", None, "user"]
    rows = [
        (id_, i % 2 or None, roles[i % 3], text)
        for i, (id_, text) in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    rows += [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "assistant", "c")] * 2
    rows += [(2, 0, "assistant", "[<\\" * 200_000 + "</s>")]
    assert_same_rows(
        chat_report(documents(spark, rows, TURN_SCHEMA)), reference_report(rows)
    )
    assert chat_report(documents(spark, [], TURN_SCHEMA)).collect() == []


def test_large_conversation_is_split_into_bounded_parts(spark, nothing_is_small):
    rows = [
        (i % 2 and i, i // 4, ["user", "assistant"][i % 3 % 2], f"<s>{i}")
        for i in range(400)
    ]
    turns_df = documents(spark, rows, TURN_SCHEMA)
    parts = (
        format_chats(turns_df, part_bytes=100)
        .where("conv_id = 0")
        .orderBy("part")
        .collect()
    )
    assert len(parts) > 10 and not any(
        part.is_whole or part.n_escaped > 25 for part in parts
    )
    expected = reference_format(reference_turns(rows)[0], INSTRUCTION_TEMPLATE)
    assert "".join(part.formatted for part in parts) == expected
    assert_same_rows(chat_report(turns_df, part_bytes=100), reference_report(rows))


def test_parser_stops_at_first_syntax_error(spark):
    text = lit("[INST]a[/INST]<s>b[/INST][INST]c[/INST]")
    assert spark.range(1).select(INSTRUCTION_TEMPLATE.parse(text)).first()[0] == [
        ("user", "a")
    ]


def test_round_trip_mismatch_fails_job(spark, monkeypatch):
    monkeypatch.setattr(ChatTemplate, "escape_controls", lambda _, text: text)
    with pytest.raises(Exception, match="Conversation 7 doesn't parse back"):
        format_chats(
            documents(spark, [(7, 0, "user", "a[/INST][INST]b")], TURN_SCHEMA)
        ).collect()


@pytest.mark.parametrize(
    "roles", [{"user": ("<a>", "<d>")}, {"user": ("<<d>>", "<e>")}]
)
def test_rejects_ambiguous_template(roles):
    with pytest.raises(ValueError, match="Expected"):
        ChatTemplate(("<a>", "<b>", "<c>"), roles)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = get_executed_plan(chat_report(read_table(spark, small_dir, "conversations")))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
