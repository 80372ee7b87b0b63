import random

from marginbook.llm.quotations import format_chats, parse_quotes, thread_messages
from marginbook.llm.reply_order import depth_first_order
from tests.llm.support import count_python_operators, table, with_conflicting_columns

# All chat turns in these tests are synthetic.
THREAD = [
    "Which ferry runs in winter? I have a bicycle.\nAnd is there tea on board?",
    "On Monday, Kim wrote:\n> Which ferry runs\n> in WINTER?\n\nOnly the small one.",
    "> And is there tea on board?\nYes.\n> I have a bicycle.\nThat is free.",
    "Thanks!\r\n\r\nHeute schrieb Sam:\r\n> Kim wrote:\r\n> > Which ferry runs in winter?\r\n> Only the small one.",
    "Try this:\n```\n>>> print(1)\n```\n> An old saying, from elsewhere.",
    "> A message that was lost.\n>> That is free.\nGood to know.",
    "> Only the small one.",
]


def messages(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows),
        "parts",
        "digest",
    )


def test_threading_links_replies_orders_messages_and_strips_quotes(spark):
    rows = [
        (1, turn, "user" if turn % 3 == 0 else "assistant", text)
        for turn, text in enumerate(THREAD)
    ]
    other_conversation = [
        (2, 0, "user", "Hello."),
        (2, 1, "user", "Anyone?"),
        (2, 2, None, "> That is free.\nIs it?"),
    ]
    threaded_df = thread_messages(messages(spark, rows + other_conversation))
    assert (
        count_python_operators(threaded_df)
        == count_python_operators(parse_quotes(messages(spark, rows)))
        == 0
    )
    assert threaded_df.filter("conv_id = 1").orderBy("position").drop(
        "conv_id", "role"
    ).collect() == [
        (0, 0, None, None, 0, THREAD[0]),
        (1, 1, 0, 1, 1, "Only the small one."),
        (2, 3, 1, 1, 2, "Thanks!"),
        (3, 4, 3, None, 3, "Try this:\n```\n>>> print(1)\n```"),
        (4, 6, 1, 1, 2, ""),
        (5, 2, 0, 1, 1, "Yes.\nThat is free."),
        (6, 5, 2, 2, 2, "Good to know."),
    ]
    chats = (
        format_chats(threaded_df, max_messages=4).orderBy("conv_id", "part").collect()
    )
    assert [[message.turn for message in chat.messages] for chat in chats] == [
        [0, 1, 3, 4],
        [6, 2, 5],
        [0, 1, 2],
    ]
    assert chats[2].text == "<|user|>\nHello.\n<|user|>\nAnyone?\n<|unknown|>\nIs it?"


def test_quote_links_to_nearest_preceding_source_message(spark):
    # These turns are synthetic test data.
    question = "Is the ferry late?"
    filler = "Nice weather."
    texts = [
        question,
        filler,
        question,
        filler,
        f"> {question}\nNo.",
        f"> {question}\n{question}",
        filler,
        f"> {question}\nYes.",
        question,
    ]
    threaded_df = thread_messages(
        messages(spark, [(1, turn, "user", text) for turn, text in enumerate(texts)])
    )
    assert {
        row.turn: row.reply_to for row in threaded_df.collect() if row.quote_level
    } == {4: 2, 5: 2, 7: 5}


def test_threading_handles_edge_case_rows(spark):
    long_text = "\n".join(f"Line {number}." for number in range(20_000))
    rows = [
        (1, None, "user", "> " + long_text.replace("\n", "\n> ") + "\nlate"),
        (1, 0, "system", long_text),
        (1, 1, "user", "tie"),
        (1, 1, "assistant", "tie"),
        (1, 1, "assistant", "tie"),
        (None, 0, None, None),
        (None, 1, "user", ">" * 5000 + " deep"),
        (3, 7, "user", ""),
    ]
    assert thread_messages(messages(spark, rows)).orderBy(
        "conv_id", "position"
    ).collect() == [
        (None, 0, 0, None, None, None, 0, ""),
        (None, 1, 1, "user", 0, None, 1, ""),
        (1, 0, 0, "system", None, None, 0, long_text),
        (1, 1, 1, "assistant", 0, None, 1, "tie"),
        (1, 2, 1, "user", 1, None, 2, "tie"),
        (1, 3, None, "user", 0, 1, 1, "late"),
        (3, 0, 7, "user", None, None, 0, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(thread_messages(messages(spark, []))).collect() == []


def test_pointer_jumping_matches_depth_first_traversal(spark):
    rng = random.Random(5)
    trees = [[0] + [1] * (size - 1) for size in (1, 2, 3, 4, 5, 8, 9, 17, 130)] + [
        list(range(130))
    ]
    trees += [
        [0, *(rng.randint(1, node) for node in range(1, size))]
        for size in range(2, 70, 3)
    ]
    rows, expected = [], []
    for conv_id, parents in enumerate(trees):
        paths = {0: ()}
        for node, parent in enumerate(parents, 1):
            paths[node] = (*paths[parent], node)
            rows.append((conv_id, node, len(parents), parent))
        expected += [
            (conv_id, path[-1], i, len(path) - 1)
            for i, path in enumerate(sorted(paths.values())[1:])
        ]
    result_df = depth_first_order(
        table(spark, "conv_id long, number long, number_total long, parent long", rows)
    )
    assert sorted(result_df.collect()) == sorted(expected)
