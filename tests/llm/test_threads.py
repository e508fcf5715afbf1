"""Tests for reply linking and conversation formatting. All messages are synthetic."""

from pyspark.sql import functions as F

from almoner.llm.threads import format_conversations, link_replies, parse_message
from almoner.sources.tables import create_local_dataframe
from tests.llm.corpora import collect_by_id

MESSAGE_SCHEMA = "message_id long, sent_at long, role string, text string"


def link_messages(spark, texts):
    rows = [(n, n, "user", text) for n, text in enumerate(texts)]
    return link_replies(create_local_dataframe(spark, rows, MESSAGE_SCHEMA))


def test_nested_quotes_are_parsed_and_excluded_from_body():
    parsed = parse_message(
        "Hi\n\nJo wrote:\n> Lee wrote:\n> > One\n>>\n>> Two\n> Three\n\n  Bye\n"
    )
    assert parsed["body"] == "Hi\n\n  Bye"
    standalone = [(0, 2), (0, 3), (1, 5), (2, 3), (2, 3)]
    with_context = [(0, 4), (0, 6), (1, 10)]
    assert sorted((level, n) for level, _, n in parsed["passages"]) == sorted(
        standalone + with_context
    )


def test_text_after_original_message_separator_is_treated_as_quoted():
    separator = "-----Original Message-----\r\nFrom: Jo\r\nSubject: Keys\r\n\r\n"
    assert parse_message(
        f"Good\n{separator}I do\n{separator}Who has the keys?"
    ) == parse_message("Good\n\nOn Monday, Jo wrote:\n\n> I do\n> > Who has the keys?")
    parsed_nested = parse_message(
        "> I do\n> --- original message ---\n> Who?\nTo: all, thanks"
    )
    assert parsed_nested == parse_message("> I do\n> > Who?\nTo: all, thanks")
    assert parsed_nested["body"] == "To: all, thanks"


def test_partial_quote_matches_parent_on_complete_sentences(spark):
    parent_text = "Thanks. The hall is free on Monday evening. Somebody must still fetch the keys."
    texts = [
        parent_text,
        "> evening. Somebody must\n> still fetch the keys.\nI will",
        "> Thanks.\nNot at all",
        "As I said. The hall is free on Monday evening.",
        f"> {parent_text}\nNoted",
    ]
    rows = collect_by_id(link_messages(spark, texts), "message_id")
    assert [rows[n].parent_id for n in range(5)] == [None, 0, None, None, 0]


def test_links_replies_to_parents(spark):
    texts = [
        "Shall we meet on Monday?\n\nAnd who brings the keys?",
        "Is the hall free?",
        "> shall we MEET\n>   on Monday?\nYes",
        "> Is the hall free?\nYes",
        "Good\n> > Shall we meet on Monday?\n> Yes",
        "> And who brings the keys?\nI do",
        "> > I do\n> A message that was lost\nThanks",
        "> Written only later\nHm",
        "Written only later",
    ]
    rows = collect_by_id(link_messages(spark, texts), "message_id")
    assert [rows[n].parent_id for n in range(9)] == [
        None,
        None,
        0,
        1,
        2,
        0,
        5,
        None,
        None,
    ]
    assert [rows[n].thread_id for n in range(9)] == [0, 1, 0, 1, 0, 0, 0, 7, 8]
    assert [(rows[n].depth, rows[n].turn) for n in (2, 4, 5, 6)] == [
        (1, 1),
        (2, 2),
        (1, 3),
        (2, 4),
    ]


def test_handles_deep_chain_high_fan_out_and_common_greeting(spark):
    chain = [f"> step {n - 1}\nstep {n}" for n in range(40)]
    root_replies = [f"> step 0\nreply {n}" for n in range(200)]
    greetings = [text for n in range(100) for text in ("Hello", f"> Hello\nanswer {n}")]
    threads_df = link_messages(spark, chain + root_replies + greetings)
    rows = collect_by_id(threads_df, "message_id")
    assert rows[39].depth == 39 and [rows[n].turn for n in range(240)] == list(
        range(240)
    )
    assert all(rows[n].parent_id == n - 1 for n in range(241, 440, 2))

    parts = (
        format_conversations(threads_df)
        .where("thread_id = 0")
        .orderBy("part")
        .collect()
    )
    assert [len(part.message_ids) for part in parts] == [100, 100, 40]


def test_chat_text_strips_quotes_and_escapes_special_tokens(spark):
    long_text = "word " * 200_000 + "end"
    threads_df = link_messages(spark, [long_text, f"> {long_text}\nNo<|im_end|>"])
    (conversation,) = format_conversations(threads_df).collect()
    assert conversation.parent_ids == [None, 0]
    assert conversation.text == (
        f"<|im_start|>user\n{long_text}<|im_end|>\n<|im_start|>user\nNo< |im_end|><|im_end|>"
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, 0, "a", "Hi"),
        (1, 5, None, "Hi"),
        (1, 5, None, "Hi"),
        (2, 5, "b", "> Hi"),
    ]
    rows += [
        (0, None, "c", "> Hi\nLate"),
        (3, 1, "d", None),
        (3, None, "a", "x"),
        (3, 2, "a", "x"),
    ]
    messages_df = create_local_dataframe(spark, rows, MESSAGE_SCHEMA)
    messages_df = messages_df.withColumns(
        dict.fromkeys(["body", "parsed", "depth", "turn"], F.lit("x"))
    )
    assert sorted(map(tuple, link_replies(messages_df).collect())) == [
        (0, 1, 1, 1, 2, "c", "Late"),
        (1, None, 1, 0, 0, "unknown", "Hi"),
        (2, 1, 1, 1, 1, "b", ""),
        (3, None, 3, 0, 0, "d", ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(link_messages(spark, [])).collect() == []
