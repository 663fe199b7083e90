"""Tests for chat templates and round-trip formatting. All chat turns are synthetic."""

import ast
import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sirenlake.llm.chat import (
    CONTROL_STRINGS,
    ChatFormat,
    format_conversations,
    parse_turns,
    unescape,
)
from sirenlake.llm.chat_digests import compute_conversation_digests
from sirenlake.llm.templates import (
    TemplateError,
    compile_template,
    fold_constants,
    parse,
)
from sirenlake.operators.frames import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import with_colliding_columns

TEXT_FRAGMENTS = [
    *CONTROL_STRINGS.values(),
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    "\n",
    "{{",
    "\N{POLICE CAR}",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def make_turns_df(spark, rows):
    return with_colliding_columns(
        create_literal_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("a {{ 1 + 2 }} {{- x[-1].n -}} \n b{{ None }}", "a 38b"),
        (
            "{% for i in x %}{{ loop.index }}{{ '.' if loop.last else ',' }}{% endfor %}",
            "1,2.",
        ),
        ("{% for i in x %}{% if i.n % 2 %}o{% else %}e{% endif %}{% endfor %}", "oe"),
        ("{% if not x %}a{% elif x[1].n > 7 %}b{% else %}c{% endif %}", "b"),
        ("{% set k = x[0]['n'] %}{{ k }}{% set k = 'c' %}{{ upper(k) }}", "7C"),
        ("{% for k in [1, 2] %}{{ k }}{% endfor %}{{ k }}", "12known"),
        ("{{ not x or x[0].n in [7] and 'yes' }}", "yes"),
        ("", ""),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    render = compile_template(source, {"x"}, {"k": "known", "upper": str.upper})
    assert render({"x": [{"n": 7}, {"n": 8}]}).text == expected


def test_folds_constants_into_single_literal():
    source = "<{{ up(a + 'b') }}{% set c = 2 %}{% if c > 1 %}!{% else %}{{ x }}{% endif %}>{{ x }}"
    folded = fold_constants(parse(source), {"a": "a", "up": str.upper})
    assert [ast.unparse(node.value) for node in folded] == ["'<AB!>'", "x"]


@pytest.mark.parametrize(
    "source",
    [
        *[
            "{{ __import__('os') }}",
            "{{ x.upper() }}",
            "{{ (lambda: 1)() }}",
            "{{ x() }}",
        ],
        *[
            "{{ 'a' * 10 ** 10 }}",
            "{{ f'{x}' }}",
            "{{ (y := 1) }}",
            "{{ [i for i in x] }}",
        ],
        *["{% if x %}", "{% endfor %}", "{% include 'a' %}", "{% for %}", "{%%}"],
        *["{{ unknown }}", "{{ 1 + }}", "{{ x"],
    ],
)
def test_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source, {"x"}, {})


def test_field_access_does_not_expose_python_attributes():
    with pytest.raises(KeyError):
        compile_template("{{ x.__class__ }}", {"x"}, {})({"x": {}})


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_turns_and_loss_text_round_trip(turns):
    output = ChatFormat().compile()(
        {"messages": [{"role": r, "text": t} for r, t in turns]}
    )
    assert list(parse_turns(output.text)) == turns
    loss_texts = [unescape(output.text[start:end]) for start, end in output.generations]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_applies_custom_chat_format(spark):
    template = (
        "{% for m in messages %}{{ open }}{{ upper(m.role) }}: {% generation %}{{ escape(m.text) }}"
        "{% endgeneration %}{% endfor %}{% if add_generation_prompt %}{{ open }}{% endif %}"
    )
    chat_format = ChatFormat(template, {"open": "<|"}, add_generation_prompt=True)
    formatted_df = format_conversations(
        make_turns_df(spark, [(1, 0, "bot", "é<|")]), chat_format
    )
    assert collect_rows(formatted_df) == [
        (1, 0, "<|BOT: é<\\|<|", [{"start": 7, "end": 11}], True)
    ]


@pytest.mark.parametrize("part_turns", [4096, 2])
def test_formats_edge_case_turns(spark, part_turns):
    long_text = "very long </s> " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 3, "assistant", long_text),
        (1, 2, "user", "tie"),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (1, -1, None, None),
        (None, 0, "user", ""),
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rows), part_turns=part_turns
    )
    transcript = f"\n\nassistant\ntwice\nassistant\ntwice\nuser\ntie\nassistant\n{long_text}\nuser\nlast\n"
    messages = [
        {"role": rows[n][2] or "", "text": rows[n][3] or ""} for n in (5, 3, 4, 2, 1, 0)
    ]
    full_text = ChatFormat().compile()({"messages": messages}).text
    assert collect_rows(compute_conversation_digests(formatted_df)) == [
        (
            1,
            6,
            sha256(transcript),
            10 + len(long_text),
            sha256(f"twicetwice{long_text}"),
            len(full_text),
        ),
        (None, 1, sha256("user\n\n"), 0, sha256(""), len("<s>[INST][/INST]")),
    ]


@pytest.mark.parametrize(
    ("template", "part_count"),
    [
        (ChatFormat().template, 4),
        (
            "<{% for m in messages %}{{ [loop.index, loop.first, loop.last] }}{% endfor %}>",
            4,
        ),
        ("{% for m in messages %}{{ messages[loop.index - 2].text }}{% endfor %}", 1),
        ("{{ len(messages) }}{% for m in messages %}{{ m.text }}{% endfor %}", 1),
        ("{% for m in messages %}{{ m.text }}{% endfor %}" * 2, 1),
        (
            "{% generation %}{% for m in messages %}{{ m.text }}{% endfor %}{% endgeneration %}",
            1,
        ),
    ],
)
def test_concatenated_parts_match_full_conversation(spark, template, part_count):
    turn_numbers = [-1, 0, 4095, 4096, 4097, None]
    turns = [
        (n, role, f"t{n}") for n, role in zip(turn_numbers, ["user", "assistant"] * 3)
    ]
    chat_format = ChatFormat(template, add_generation_prompt=True)
    expected = chat_format.compile()(
        {"messages": [{"role": r, "text": t} for _, r, t in turns]}
    )
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in turns]
    formatted_rows = format_conversations(
        make_turns_df(spark, rows), chat_format
    ).collect()
    for conv_id in (1, None):
        parts = [part for part in formatted_rows if part.conv_id == conv_id]
        parts.sort(key=lambda part: (part.part is None, part.part))
        assert "".join(part.text for part in parts) == expected.text
        loss_texts = [
            part.text[start:end] for part in parts for start, end in part.loss_spans
        ]
        assert loss_texts == [
            expected.text[start:end] for start, end in expected.generations
        ]
        assert len(parts) == part_count


def test_handles_empty_input(spark):
    assert compute_conversation_digests(
        format_conversations(make_turns_df(spark, []))
    ).isEmpty()


def test_sample_table_digests_match_source_turns(spark, data_root):
    turns_df = spark.read.parquet(str(data_root / "sf0.01" / "conversations.parquet"))
    transcripts = defaultdict(str)
    loss_texts = defaultdict(str)
    for conv_id, _, role, text in collect_rows(
        turns_df.fillna(""), "conv_id", "turn", "role", "text"
    ):
        transcripts[conv_id] += f"{role}\n{text}\n"
        loss_texts[conv_id] += text if role == "assistant" else ""
    digests_df = compute_conversation_digests(format_conversations(turns_df))
    assert collect_rows(digests_df, "conv_id", "turns_sha256", "loss_sha256") == [
        (
            key,
            *[
                hashlib.sha256(texts[key].encode()).hexdigest()
                for texts in (transcripts, loss_texts)
            ],
        )
        for key in transcripts
    ]
