"""Quotation parsing and reply trees on messages made up for the tests."""

from folio.llm.quote_threads import link_conversations, parse_message, passage_hash


def test_levels_and_introductions():
    text = "Hello\nthere\n\nAnn wrote:\n> Two\n> lines\n>\n> next\n>> older\n> > older still\nbye"
    own, passages = parse_message(text)
    assert own == "Hello\nthere\n\nbye"
    assert passages == [
        (0, passage_hash(["hello there"])),
        (1, passage_hash(["two  lines"])),
        (1, passage_hash(["NEXT"])),
        (2, passage_hash(["older", "older still"])),
        (0, passage_hash(["bye"])),
    ]


def test_texts_without_words():
    assert parse_message("") == ("", [])
    assert parse_message("> \n>>\n \n") == ("", [])
    assert parse_message("Bob wrote:\n> x") == ("", [(1, passage_hash(["x"]))])


def test_conversations(spark):
    rows = [
        (1, "First question"),
        (2, "Another topic\n\nwith a second part"),
        (3, "> First\n> question\nAn answer"),
        (4, "Sam wrote:\n> > first question\n> An answer\n\nThanks"),
        (5, "> with a second part\nA reply to two"),
        (6, "> never written\nalone"),
        (7, None),
        (8, ""),
        (8, ""),
        (None, "> First question\nlost"),
        (9, "First question"),
        (10, "> first question\nto the second asker"),
        (11, "> > First question\n> unknown\nto an ancestor"),
    ]
    found = link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.position, r.parent_id) for r in found if r.message_id < 7) == [
        (1, 1, 1, None), (2, 2, 1, None), (3, 1, 2, 1), (4, 1, 3, 3), (5, 2, 2, 2), (6, 6, 1, None),
    ]
    assert {r.message_id: r.parent_id for r in found if r.message_id >= 7} == {7: None, 8: None, 9: None, 10: 9, 11: 9}
    assert {r.text for r in found if r.message_id == 4} == {"Thanks"}


def test_ids_far_apart(spark):
    step = 50_000
    rows = [(i * step, f"turn {i}" if i == 0 else f"> turn {i - 1}\nturn {i}") for i in range(12)]
    found = link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.position) for r in found) == [(i * step, 0, i + 1) for i in range(12)]


def test_empty_table(spark):
    assert link_conversations(spark.createDataFrame([], "message_id long, text string")).collect() == []
