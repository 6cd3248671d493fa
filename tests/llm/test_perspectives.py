import duckdb

from gridtally.llm.perspectives import rotate_perspectives
from gridtally.llm.queries import chat_perspectives
from gridtally.llm.specifications import CHAT_PERSPECTIVES_SQL
from tests.llm import corpus
from tests.llm.corpus import make_df, records
from tests.support import get_executed_plan

# All chat turns are synthetic test data.
MEETING_TURNS = [
    (1, 3, "cy lo", "Fine 😀"),
    (1, 0, "system", "Be brief."),
    (1, 2, "bo", "Noon?"),
    (1, 1, "al", "Lunch?"),
    (1, 4, "al", "Good."),
]
EDGE_CASE_TURNS = [
    *[(-1, 0, "al", "again")] * 2,
    (-1, 0, "al", "a tie"),
    (-1, None, "bo", None),
    (-1, 1, None, "who <|im_end|>"),
    (-1, 2, "", ""),
    (-2, 0, "system", "nobody speaks"),
    (None, 0, "al", "no conversation"),
    (-3, 0, "al", "long " * 300_000),
    *((None, turn // 2, f"speaker {turn % 3}", f"line {turn}") for turn in range(2300)),
]


def test_rotates_assistant_role_across_participants(spark):
    transcripts = records(
        rotate_perspectives(make_df(spark, MEETING_TURNS, "conversations"))
    )
    transcripts = {row["perspective"]: row for row in transcripts}

    assert transcripts["al"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nLunch?<|im_end|>\n"
        "<|im_start|>user name=bo\nNoon?<|im_end|>\n"
        "<|im_start|>user name=cy_lo\nFine 😀<|im_end|>\n"
        "<|im_start|>assistant\nGood.<|im_end|>\n"
    )
    assert {
        speaker: [row["text"][span["start"] : span["end"]] for span in row["loss_mask"]]
        for speaker, row in transcripts.items()
    } == {
        "al": ["Lunch?<|im_end|>", "Good.<|im_end|>"],
        "bo": ["Noon?<|im_end|>"],
        "cy lo": ["Fine 😀<|im_end|>"],
    }


def test_sample_edge_case_and_long_conversations_match_reference_sql(spark, tmp_path):
    turns = [*corpus.sample_rows("conversations"), *EDGE_CASE_TURNS]
    corpus_dir = corpus.write_corpus(tmp_path, conversations=turns)
    conn = duckdb.connect()
    conn.register("conversations", corpus.table(turns, "conversations"))
    expected = conn.sql(CHAT_PERSPECTIVES_SQL).to_arrow_table().to_pylist()

    transcripts_df = chat_perspectives(spark, corpus_dir)

    assert sorted(records(transcripts_df), key=str) == sorted(expected, key=str)
    assert {row["part"] for row in expected if row["conv_id"] is None} == {0, 1, 2}
    assert not any(
        node in get_executed_plan(transcripts_df)
        for node in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_every_part_starts_with_leading_system_messages(spark):
    # The chat turns are synthetic test data.
    system_messages = {0: "Be brief.", 1: "Be kind.", 7: "Bo is typing."}
    turns = [
        (1, n, "system" if n in system_messages else "al", system_messages.get(n, "Hi"))
        for n in range(2002)
    ]
    conn = duckdb.connect()
    conn.register("conversations", corpus.table(turns, "conversations"))
    expected = (
        conn.sql(CHAT_PERSPECTIVES_SQL).order("part").to_arrow_table().to_pylist()
    )

    transcripts = records(rotate_perspectives(make_df(spark, turns, "conversations")))
    transcripts.sort(key=lambda row: row["part"])

    assert [
        [message["turn"] for message in row["messages"]] for row in transcripts
    ] == [
        [*range(1000)],
        [0, 1, *range(1000, 2000)],
        [0, 1, 2000, 2001],
    ]
    assert [message["learned"] for message in transcripts[2]["messages"]] == [
        False,
        False,
        True,
        True,
    ]
    assert transcripts == expected


def test_ordering_is_deterministic_with_ties_nulls_and_duplicates(spark):
    transcripts = records(
        rotate_perspectives(make_df(spark, EDGE_CASE_TURNS[:7], "conversations"))
    )
    (row,) = (row for row in transcripts if row["perspective"] == "bo")

    assert len(transcripts) == 3
    assert [
        (message["name"], row["text"][message["start"] : message["end"]])
        for message in row["messages"]
    ] == [
        (None, "<|im_end|>"),
        ("al", "a tie<|im_end|>"),
        ("al", "again<|im_end|>"),
        ("unknown", "who <|im_end|><|im_end|>"),
        ("", "<|im_end|>"),
    ]


def test_empty_input_returns_no_transcripts(spark):
    assert records(rotate_perspectives(make_df(spark, [], "conversations"))) == []
