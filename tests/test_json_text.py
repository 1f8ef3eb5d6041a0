"""Compare payload parsing with Python's JSON parser. All payloads, valid or malformed, are synthetic."""

import json
import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_physical_plan
from tests.made_up import june, make_event_log
from watchloom.features import relation
from watchloom.sources.events import with_payload
from watchloom.sources.inputs import EVENT_LOG

FIELDS = ("user_id", "video_id", "percentage_watched")
MALFORMED_RESULT = (None, None, None, False)

VALUES = [
    *(
        "7",
        "-0",
        "0",
        "1.50",
        "1e2",
        "1E+400",
        "-1e400",
        "123456789012345678901234567890",
        "true",
        "false",
        "null",
    ),
    *(
        '""',
        '" a "',
        '"0"',
        '"1.50"',
        '"{x"',
        '"[1]"',
        '"=a"',
        '"a.b"',
        r'"\"Infinity\""',
        r'"é\n\\\""',
        '"$1"',
    ),
    *(
        '"87.5"',
        '" 87.5"',
        '"87.5\\n"',
        '"+5"',
        '"05"',
        '"5."',
        '"5d"',
        '"0x10"',
        '"NaN"',
        '"12,5"',
        '"١٢"',
    ),
    *("{}", "[]", '{"user_id": "decoy"}', '[1.0, {"video_id": null}, "a:b"]'),
]


def reference_parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return MALFORMED_RESULT
    if not isinstance(payload, dict):
        return MALFORMED_RESULT
    scalars = {
        name: json.dumps(value) if isinstance(value, bool) else value
        for name, value in payload.items()
    }
    user_id, video_id, percentage = (
        scalars[name] if isinstance(scalars.get(name), str) else None for name in FIELDS
    )
    is_number = re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", percentage or ""
    )
    return (
        user_id,
        video_id,
        float(percentage) if is_number and math.isfinite(float(percentage)) else None,
        True,
    )


def assert_parsed_correctly(payloads):
    parsed_df = with_payload(
        make_event_log(*({"params": text, "received_at": june(1)} for text in payloads))
    )
    actual = parsed_df.select("params", *FIELDS, "is_well_formed").collect()
    assert len(actual) == len(payloads)
    for text, *fields in actual:
        assert tuple(fields) == reference_parse(text), text


def test_scalars_are_read_verbatim_and_nested_values_are_null(spark):
    template = (
        '{{"a": {1}, "user_id":{0} ,\n"video_id" : {1}, "percentage_watched":\t{0}}}'
    )
    assert_parsed_correctly(
        [template.format(first, second) for first in VALUES for second in VALUES]
    )


def test_payload_must_be_a_single_json_object(spark):
    valid = '{"user_id": "u"}'
    assert_parsed_correctly(
        [
            None,
            "",
            " ",
            "null",
            "7",
            json.dumps(valid),
            f"[{valid}]",
            f"{valid}x",
            f"{valid}}}",
            f"{valid}]",
            f"{valid}]}}",
        ]
        + [
            f"{valid},{valid}",
            f"{valid} {valid}",
            "{'user_id': 'u'}",
            '{"user_id": "u",}',
            '{"user_id": NaN}',
            "{}",
        ]
        + [
            '{"user_id": 01}',
            '{"user_id": "a\tb"}',
            r'{"user_id": "a\x,"video_id": "v"}',
        ]
        + [f" {valid}\n", '{"USER_ID": 1}']
    )


def test_rejects_json_injection(spark):
    injected = '{"user_id":"forged","video_id":"v","percentage_watched":5}'
    assert_parsed_correctly(
        [
            f'{{"user_id":"a"}}],"items":[{injected}',
            '{"user_id":"a"},{"watchloom_end_of_text":""}',
        ]
    )


def test_truncated_and_corrupted_payloads_match_reference_parser(spark):
    rng = random.Random(1)
    text = '{"p":{"video_id":[1.0]},"user_id":"a\\"b","video_id":1.50,"percentage_watched":8.5e1,"q":true}'

    def corrupt_payload():
        index = rng.randrange(len(text))
        return (
            text[:index]
            + rng.choice(['"', "\\", "{", "}", "[", "]", ",", ":", " ", "0", ""])
            + text[index + 1 :]
        )

    assert_parsed_correctly(
        [text[:end] for end in range(len(text))]
        + [corrupt_payload() for _ in range(3000)]
    )


def test_large_payload_is_fully_parsed(spark):
    padding = {"note": 'a"b\\' * 200_000, "list": [{"k": "v"}, "x", 1.5] * 20_000}
    assert_parsed_correctly(
        [json.dumps(padding | {"user_id": 1.5, "video_id": "last"})]
    )


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
NAMES = st.sampled_from(FIELDS) | st.text(max_size=2)
NESTED = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(NAMES, inner), max_leaves=4
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.dictionaries(NAMES, NESTED), max_size=40), st.booleans())
def test_arbitrary_json_objects_match_reference_parser(spark, payloads, ensure_ascii):
    assert_parsed_correctly(
        [json.dumps(payload, ensure_ascii=ensure_ascii) for payload in payloads]
    )


def test_relation_scans_and_parses_event_log_once(spark, sample_dir):
    plan = get_physical_plan(relation.build(EVENT_LOG.read(spark, sample_dir)))
    assert (
        plan.count("FileScan")
        == plan.count("from_json(")
        == plan.count("Exchange")
        == 1
    )
    assert "PushedFilters: [In(event" in plan
    assert "received_at" not in plan
