"""Transcripts, made up here, whose roles are recovered."""

from __future__ import annotations

from martkit.llm import transcripts

KNOWN = [("User: How are goats fed?\nAssistant: With hay.\nAnd with water.\nUser: Thanks", ["User", "Assistant", "assistant", "User"]),
         ("Q: What is a kid?\nA: A young goat.\nWhat do they eat?\nMilk, at first.", ["User", "Assistant", "User", "Assistant"])] * 20


def test_parse(spark):
    model = transcripts.count_lines(spark.createDataFrame(KNOWN, "text string, roles array<string>"))
    rows = [(1, 0, "Human: Do goats climb?\nAI: They do.\nUser: Where?\nAI: On rocks."), (2, 0, None), (3, 0, ""),
            (4, 0, "Q: Is it late?\nA: It is."), (None, 0, "Note: a line with a colon")]
    found = {r.conv_id: r for r in transcripts.parse(spark.createDataFrame(rows, "conv_id long, part long, text string"), model).collect()}
    assert found[1].roles == ["user", "assistant", "user", "assistant"]
    assert found[1].texts == ["Do goats climb?", "They do.", "Where?", "On rocks."]
    assert found[2].roles == found[3].roles == [] and found[3].chat == ""
    assert found[4].chat == "<|im_start|>user\nIs it late?<|im_end|>\n<|im_start|>assistant\nIt is.<|im_end|>\n"
    assert found[None].texts == ["Note: a line with a colon"]
