import datetime as dt
import json

from roadedits.llm.toolcalls import link_tool_calls
from roadedits.llm.urllists import judge_captures


def test_tool_calls(spark):
    # conversations made up for the test
    call = lambda id, after, **arguments: {"id": id, "name": "find", "after": after, "arguments": arguments}
    said = lambda *calls: json.dumps({"tool_calls": calls})
    rows = [(1, 0, "user", "hello"), (1, 5, "assistant", said(call("a", None, text="x", limit=2))), (1, 1, "assistant", said(call("b", "a", limit="2"), call("c", "b", text="y", more=1))),
            (1, 6, "tool", '{"tool_call_id": "a", "content": {"z": 1, "b": [true, null]}}'), (1, 7, "tool", '{"tool_call_id": "a", "content": "late"}'),
            (1, 8, "tool", '{"tool_call_id": "nobody", "content": 1}'), (2, 1, "assistant", said(call("p", "q", text=""), call("q", "p", text=""))),
            (2, 2, "assistant", said({"id": "r", "name": "other", "arguments": {}}, call("r", None))), (2, 3, "assistant", "no json"), (2, None, None, None), (None, 1, "assistant", said(call("a", None)))]
    tools = spark.createDataFrame([("find", "text", "string", True), ("find", "limit", "integer", False)], "tool string, parameter string, type string, required boolean")
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(x.conv_id, x.call_id): x for x in link_tool_calls(messages, tools).collect()}
    assert {k: x.depth for k, x in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "p"): None, (2, "q"): None, (2, "r"): 0}
    assert got[1, "a"].exchange == '{"arguments":{"limit":2,"text":"x"},"id":"a","name":"find","result":{"b":[true,null],"z":1}}'
    assert [sorted(got[k].errors) for k in ((1, "a"), (1, "b"), (1, "c"), (2, "p"))] == [[], ["missing text", "not integer: limit"], ["unknown more"], ["circular"]]
    assert link_tool_calls(messages.limit(0), tools).count() == 0


def test_tool_calls_whose_identifiers_start_again(spark):
    # a conversation made up for the test
    said = lambda after, n: json.dumps({"tool_calls": [{"id": "call_0", "name": "find", "after": after, "arguments": {"n": n}}]})
    given = lambda content: json.dumps({"tool_call_id": "call_0", "content": content})
    rows = [(1, 1, "assistant", said(None, 1)), (1, 2, "tool", given("one")), (1, 3, "assistant", said("call_0", 2)),
            (1, 5, "assistant", said("call_0", 3)), (1, 6, "tool", given("three")), (1, 7, "tool", given("late")), (1, 5, "assistant", said("call_0", 3))]
    tools = spark.createDataFrame([("find", "n", "integer", True)], "tool string, parameter string, type string, required boolean")
    got = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tools).collect()
    assert sorted((x.turn, x.depth, x.result_turn, json.loads(x.exchange)["result"]) for x in got) == [(1, 0, 2, "one"), (3, 1, None, None), (5, 2, 6, "three")]


def test_calls_that_need_several_results(spark):
    # conversations made up for the test: a diamond with a longer side, a circle with a call behind it, and a long chain
    needs = {1: {"a": None, "b": ["a"], "c": "a", "d": ["c"], "e": ["b", "d", "b", None, "nobody"]},
             2: {"p": ["r"], "q": ["p"], "r": ["q", "s"], "s": [], "t": ["s", "p"], "u": ["u"]},
             3: {f"n{k}": [f"n{k - 1}", f"n{k - 3}"] for k in range(21)}}
    rows = [(conv, turn, "assistant", json.dumps({"tool_calls": [{"id": id, "name": "find", "after": after, "arguments": {}}]}))
            for conv, calls in needs.items() for turn, (id, after) in enumerate(calls.items())]
    tools = spark.createDataFrame([("find", "n", "integer", False)], "tool string, parameter string, type string, required boolean")
    got = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tools).collect()
    assert {(x.conv_id, x.call_id): x.depth for x in got} == {
        **{(1, id): depth for id, depth in zip("abcde", (0, 1, 1, 2, 3))}, **{(2, id): None for id in "pqrtu"}, (2, "s"): 0, **{(3, f"n{k}"): k for k in range(21)}}
    assert len(got) == sum(map(len, needs.values()))


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad", "evil.com", "add", day(5)), ("bad", "EVIL.com", "remove", day(10)), ("bad", "evil.com", "add", day(20)), ("ads", "x.evil.com", "add", day(1)),
               ("ads", "x.evil.com", "remove", day(1)), ("bad", "evil.com", "add", day(6)), (None, "evil.com", "add", day(1)), ("bad", "ok.com", "remove", day(1))]
    pages = [(1, "https://u@a.EVIL.com:80/p?q", day(4)), (2, "https://a.evil.com./", day(5)), (3, "http://evil.com", day(10)), (4, "http://evil.com", day(25)), (5, "http://x.evil.com/", day(7)),
             (6, "http://notevil.com", day(7)), (7, None, day(7)), (8, "nonsense", day(7)), (9, "http://evil.com", None), (2, "https://a.evil.com./", day(5)), (10, "http://ok.com", day(3))]
    got = judge_captures(spark.createDataFrame(pages, "page_id long, url string, fetched timestamp"),
                         spark.createDataFrame(entries, "list string, domain string, action string, since timestamp")).collect()
    assert sorted((x.page_id, tuple(x.lists), x.domain) for x in got if x.blocked) == [
        (2, ("bad",), "evil.com"), (4, ("bad",), "evil.com"), (5, ("ads", "bad"), "x.evil.com")]
    assert len(got) == 10
