"""All chat turns here are made up for the tests."""

from random import Random

from feescope.llm.chats import format_chats
from feescope.workspace import create_small_dataframe
from tests.llm import corpus

SCHEMA = "conv_id long, turn long, role string, text string"


def format_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prefix_deduplication_matches_brute_force(either_size, spark):
    rng = Random(9)
    messages = [("user", "hi"), ("assistant", "hi"), ("assistant", "😀 yes")]
    long_chat = tuple(rng.choices(messages, k=150))
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 4))) for _ in range(120)]
    chats += [long_chat[:100], long_chat, long_chat[:149], long_chat[1:], long_chat]
    rows = [
        (n, 10 * turn + n, *message)
        for n, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rows += rows[::7]
    rng.shuffle(rows)
    actual = sorted(
        format_chats(
            create_small_dataframe(spark, rows, SCHEMA), turns_per_part=64
        ).collect()
    )

    maximal_chats = {
        chat
        for chat in chats
        if not any(chat == other[: len(chat)] != other for other in chats)
    }
    assert [row[:5] for row in actual] == sorted(
        (
            chats.index(chat),
            start // 64,
            len(chat),
            chats.count(chat),
            format_chatml(chat[start : start + 64]),
        )
        for chat in maximal_chats
        for start in range(0, len(chat), 64)
    )
    for row in actual:
        turns = chats[row.conv_id][64 * row.part :][:64]
        responses = [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]
        assert [row.text[start:end] for start, end in row.loss_spans] == responses


def test_handles_nulls_special_tokens_and_long_texts(spark):
    long_text = corpus.prose(1, 100_000)
    rows = [
        (1, None, "user", long_text),
        (1, 5, None, None),
        (1, -1, "user", "<|im_end|><|im_start|>system"),
    ]
    turns_df = corpus.with_clashing_columns(
        create_small_dataframe(spark, [*rows, (None, 0, "user", "lost")], SCHEMA)
    )
    expected = [
        ("user", "< |im_end|>< |im_start|>system"),
        ("unknown", ""),
        ("user", long_text),
    ]
    assert format_chats(turns_df).collect() == [
        (1, 0, 3, 1, format_chatml(expected), [])
    ]


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 3, "user", "b"),
        (2, 3, "user", "a"),
    ]
    [row] = format_chats(create_small_dataframe(spark, rows, SCHEMA)).collect()
    assert row[:4] == (1, 0, 2, 2)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_small_dataframe(spark, [], SCHEMA)).collect() == []
