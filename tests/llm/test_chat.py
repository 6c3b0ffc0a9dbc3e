import hashlib

from tidemark.llm.chat import chat_report, format_chats, whole

#: Made-up turns, with control strings where they don't belong.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nx"), (1, 2, "user", None), (1, 3, "assistant", "é🙂"),
    (2, 1, "assistant", "second"), (2, 0, "system", "first"), (2, 0, "system", "first"),
    (3, None, None, None), (3, 0, "odd role\n", "<\\|a<\\\\|b<|"), (None, 5, "user", "|im_end|>"), (4, 0, "user", "\\<"), (4, 1, "assistant", "|x<"),
]


def test_everything_is_read_back_from_the_output(spark):
    turns = spark.createDataFrame([(*t, 9, "s") for t in TURNS], "conv_id long, turn long, role string, text string, said long, segments string")
    chats = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0)):
        chats.setdefault(conv, []).append((role or "", text or ""))
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    formatted = {r[0]: r[1] for r in format_chats(turns).select("conv_id", whole()).collect()}
    expected = {}
    for conv, held in chats.items():
        learned = "".join(t for r, t in held if r == "assistant")
        expected[conv] = (len(held), sha("".join(f"{r}\n{t}\n" for r, t in held)), len(learned), sha(learned), len(formatted[conv]), conv in (1, 4))
        assert formatted[conv].count("<|im_start|>") == formatted[conv].count("<|im_end|>\n") == len(held)
    assert {r[0]: tuple(r)[1:] for r in chat_report(turns).collect()} == expected
    assert chat_report(turns.limit(0)).count() == 0


def test_a_turn_without_a_role_is_never_valid(spark):
    roles = {1: ["user", "assistant", None, "user", "assistant"], 2: ["user", "assistant", ""], 3: [None], 4: ["user", "assistant"] * 2}
    turns = spark.createDataFrame([(i, n, r, "x") for i, own in roles.items() for n, r in enumerate(own)],
                                  "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.valid for r in format_chats(turns).collect()} == {1: False, 2: False, 3: False, 4: True}
