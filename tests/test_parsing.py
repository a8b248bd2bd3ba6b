"""Tests for parsing unusual or malformed JSON. Messages are synthetic and deliberately corrupted."""

import json

from tests.compare import assert_rows_equal, collect_tuples
from tests.samples import INF, NAN, timestamp_at, create_df, write
from tickloom.operators.feed import extract_ticks, extract_ticker_lines
from tickloom.operators.parsing import is_json, explode_field_types, with_json_fields
from tickloom.plans.dashboard.sessions import dashboard_poll_replay
from tickloom.plans.feed.audits import classify_frames
from tickloom.schemas import FEED_FRAMES, POLLS, TICK, select_fields

FIELDS = select_fields(TICK, "symbol", "last")


def create_feed_frames_df(spark, messages):
    rows = [
        {"seq": seq, "connection_id": seq, "value": message}
        for seq, message in enumerate(messages)
    ]
    return create_df(spark, rows, FEED_FRAMES)


def make_ticker_message(data: str) -> str:
    return f'{{"channel":"ticker","data":{data}}}'


def test_mistyped_fields_are_null_and_malformed_lines_are_not_objects(spark):
    object_cases = {
        '{"last":2,"extra":{"symbol":"B"},"symbol":"A"}': ("A", 2.0),
        ' {"symbol":"A\\u00e9\\n","last":NaN} ': ("Aé\n", NAN),
        '{"symbol":"NaN","last":-Infinity}': ("NaN", -INF),
        '{"last":"1.5","symbol":""}': ("", None),
        '{"last" : "NaN","symbol":"A"}': ("A", None),
        '{"last":{"last":1},"symbol":"A"}': ("A", None),
        '{"symbol":5,"last":1e2}': (None, 100.0),
        '{"Symbol":"A","LAST":1}': (None, None),
        '{"last":1,"last":2}': (None, 2.0),
        "{}": (None, None),
    }
    valid_line = '{"symbol":"A","last":1}'
    invalid_lines = [
        None,
        "",
        "null",
        "7",
        f"[{valid_line}]",
        valid_line[:-1],
        valid_line + "x",
        valid_line + valid_line,
    ]
    invalid_lines += [
        f"{valid_line},{valid_line}",
        valid_line.replace('"', "'"),
        valid_line[:-1] + ",}",
        '{"last":01}',
    ]
    invalid_lines += [
        valid_line + ',{"symbol":"B","last":2}]}',
        '{"last":5},{}]',
        valid_line + ",null]",
    ]

    parsed_df = with_json_fields(
        create_feed_frames_df(spark, [*object_cases, *invalid_lines]), "value", FIELDS
    )
    expected = [(*fields, True) for fields in object_cases.values()]
    expected += [(None, None, False)] * len(invalid_lines)
    assert_rows_equal(
        collect_tuples(parsed_df, "seq", "symbol", "last", "is_object"),
        [(seq, *row) for seq, row in enumerate(expected)],
    )


def test_parsers_reject_unmatched_closing_bracket(spark):
    frames = create_feed_frames_df(
        spark,
        [
            make_ticker_message('[{"last":1}]') + suffix
            for suffix in (",{}]", ",null] x", "]")
        ],
    )
    assert extract_ticker_lines(frames).isEmpty() and extract_ticks(frames).isEmpty()
    assert explode_field_types(frames, "value").isEmpty()
    assert frames.filter(is_json("value")).isEmpty()


def test_poll_body_must_be_strict_json(spark, tmp_path):
    bodies = ['{"last":5}', '{"last":5},{}]', '{"last":5,"rsi":NaN}', '{"last":"NaN"}']
    poll = {"session_id": 1, "polled_at": timestamp_at(0), "http_status": 200}
    polls = [poll | {"seq": seq, "body": body} for seq, body in enumerate(bodies)]
    write(tmp_path / "polls.parquet", polls, POLLS)
    replayed = sorted(
        collect_tuples(dashboard_poll_replay(spark, str(tmp_path)), "seq", "health")
    )
    assert [health for _, health in replayed] == [
        "LIVE",
        "FAILED",
        "FAILED",
        "INVALID PAYLOAD",
    ]


def test_frame_parsers_agree_on_relayed_frames(spark):
    payload = '{"symbol":"A","last":1}'
    expected_kinds = {
        make_ticker_message(f"[{payload}]"): "relayed",
        make_ticker_message(f'[{payload},{{"symbol":"B","last":"2"}}]'): "relayed",
        make_ticker_message(f'[{payload},7,"x",[{{}}]]'): "relayed",
        f'{{"data":[{payload},7,{{}}],"channel":"ticker"}}': "relayed",
        make_ticker_message(f"[null,{payload}]"): "no_payload",
        make_ticker_message(f"[7,{payload}]"): "no_payload",
        make_ticker_message(f"[[{payload}]]"): "no_payload",
        make_ticker_message(json.dumps([payload])): "no_payload",
        make_ticker_message(payload): "no_payload",
        make_ticker_message("[]"): "no_payload",
        '{"channel":"ticker"}': "no_payload",
        f'{{"channel":"Ticker","data":[{payload}]}}': "other_channel",
        f'{{"result":{{"channel":"ticker"}},"data":[{payload}]}}': "no_channel",
        make_ticker_message(f"[{payload}]")[:-1]: "malformed",
        make_ticker_message(f"[{payload}]") + "}": "malformed",
        make_ticker_message(f'[{payload},{{"a":nope}},{{}}]'): "malformed",
        None: "malformed",
    }
    frames = create_feed_frames_df(spark, expected_kinds)
    relayed_seqs = [
        seq for seq, kind in enumerate(expected_kinds.values()) if kind == "relayed"
    ]

    assert_rows_equal(
        collect_tuples(classify_frames(frames), "connection_id", "kind"),
        enumerate(expected_kinds.values()),
    )
    assert_rows_equal(
        collect_tuples(extract_ticker_lines(frames), "seq", "line"),
        [(seq, payload) for seq in relayed_seqs],
    )
    assert_rows_equal(
        collect_tuples(extract_ticks(frames, FIELDS), "seq", "symbol", "last"),
        [(seq, "A", 1) for seq in relayed_seqs],
    )


def test_relayed_line_preserves_all_payload_fields(spark):
    payload = {
        "numbers": [NAN, INF, -INF, 1.25, 2**70],
        "texts": [
            "NaN",
            "~NaN",
            "-Infinity",
            "{",
            "~~{",
            'say "NaN"',
            "two\nlines",
            "\\",
            "é",
        ],
        "NaN": {"nothing": None},
    }
    value = json.dumps({"channel": "ticker", "data": [payload]}, indent=2)
    ((line,),) = collect_tuples(
        extract_ticker_lines(create_feed_frames_df(spark, [value])), "line"
    )
    assert "\n" not in line
    assert json.dumps(json.loads(line)) == json.dumps(payload)


def test_field_types_distinguish_quoted_values_and_use_last_duplicate_key(spark):
    line = '{"a":1,"a":"1","b":NaN,"c":"true","d":false,"e":null,"f":[1],"g":{"h":1},"":"{"}'
    assert dict(
        collect_tuples(
            explode_field_types(create_feed_frames_df(spark, [line]), "value"),
            "field",
            "json_type",
        )
    ) == {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "boolean",
        "e": "null",
        "f": "array",
        "g": "object",
        "": "string",
    }
