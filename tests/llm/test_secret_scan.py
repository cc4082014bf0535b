import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from stocktide.llm import queries
from stocktide.llm.automaton import compile_patterns
from stocktide.llm.secret_scan import RULES, find_secrets
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
)

# All credentials in this file are fake test data.
TEXT_FRAGMENTS = [
    *"password PassWd secret TOKEN api_key apikey toKen = : \" ' AKIA AKIAEXAMPLE0000 0123456789abcdef é 😀 x".split(),
    *(
        " ",
        "   ",
        "\n",
        "token=",
        "secret: ",
        "not-a-real-one",
        "beef",
        "eyJ",
        "ghp_",
        "xoxb-",
        "Z" * 30,
    ),
    *("Authorization: Bearer ", "-----BEGIN TEST PRIVATE KEY-----"),
]


def spans_by_regex(text: str | None, whole_kinds: tuple[str, ...] = ()) -> list[tuple]:
    spans = []
    for rule_index, rule in enumerate(RULES):
        flags = re.ASCII | (re.IGNORECASE if rule.ignore_case else re.NOFLAG)
        for match in re.finditer(
            f"(?:{rule.context})(?P<secret>{rule.marker}{rule.alphabet}+)",
            text or "",
            flags,
        ):
            if len(match["secret"]) >= rule.min_length:
                spans.append(
                    (
                        match.start(0 if rule.kind in whole_kinds else "secret"),
                        rule_index,
                        match.end("secret"),
                    )
                )
    return [
        (RULES[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


def scan(spark, texts: list[str]) -> list[list[tuple]]:
    rows = (
        find_secrets(make_documents_df(spark, enumerate(texts)))
        .sort("doc_id")
        .select("secrets")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in rows]


def test_spans_cover_only_the_secret_and_use_code_point_offsets(spark):
    cases = {
        'é😀 Token = "0123456789abcdef"': [("assign", 12, 28), ("hex", 12, 28)],
        "token=secret: swallowed-by-a-short-match": [],
        "passwd==abcdefghijk": [("assign", 7, 19)],
        "xAKIAAKIAEXAMPLE000 AKIAEXAMPLE000000": [("access", 1, 19)],
        "token" + " " * 2000 + "=" + "q" * 2000: [("assign", 2006, 4006)],
        "secret=": [],
        "belongs-to-the-next-text": [],
    }
    assert scan(spark, list(cases)) == list(cases.values())


def test_automaton_matches_regex_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(120))) for _ in range(1500)
    ]
    expected = list(map(spans_by_regex, texts))
    assert scan(spark, texts) == expected
    assert {kind for spans in expected for kind, *_ in spans} == {
        rule.kind for rule in RULES
    }


def test_equivalent_patterns_minimize_to_same_state_count():
    state_counts = [
        len(compile_patterns([(pattern, False)]).accepts)
        for pattern in ("(ab|cb|ab)[0-9]+", "[ac]b[0-9]+")
    ]
    assert state_counts == [4, 4]


@pytest.mark.parametrize(
    "pattern",
    ["abc", "(a[b]+", "a)[b]+", "a{2}[b]+", "a|[b]+", "^[b]+", "(?:a)[b]+", "é[b]+"],
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([(pattern, False)])


def test_handles_edge_case_rows_and_empty_input(spark, nothing):
    rows = [*make_edge_case_rows(), (20, "é " * 700_000 + "api_key: not-a-real-one")]
    result_df = find_secrets(make_documents_df(spark, rows))
    assert Counter(
        (row.doc_id, *row.secrets) for row in result_df.collect()
    ) == Counter((doc_id, *spans_by_regex(text)) for doc_id, text, *_ in rows)
    assert_colliding_columns_preserved(result_df, "secrets")
    assert not find_secrets(nothing).collect()


def test_secret_findings_counts_and_lists_spans(spark, corpus):
    def build_expected_row(doc_id: int, spans: list[tuple]) -> tuple:
        kinds = ("assign", "access", "hex")
        base_spans = ",".join(
            "{}:{}:{}".format(*span) for span in spans if span[0] in kinds
        )
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        return (
            doc_id,
            *counts,
            sha256(base_spans.encode()).hexdigest(),
            ",".join("{}:{}:{}".format(*span) for span in spans),
        )

    rows = queries.read_table(spark, corpus).collect()
    expected = [
        build_expected_row(
            row.doc_id, spans_by_regex(row.text, whole_kinds=("assign",))
        )
        for row in rows
    ]
    assert collect_multiset(queries.secret_findings(spark, corpus)) == Counter(expected)
    assert any(row[1] for row in expected)


def test_secret_findings_starts_assignment_spans_at_key_name(spark, tmp_path):
    cases = {
        'é😀 Token = "0123456789abcdef"': "assign:3:28,hex:12:28",
        "password = too-short": "",
        "token=x token 'API_KEY': not-a-real-one;secret=not-a-real-one": "assign:15:39,assign:40:61",
        "token" + " " * 2000 + "=" + "q" * 12: "assign:0:2018",
        "Authorization: Bearer " + "Z" * 20: "bearer:22:42",
    }
    make_documents_df(spark, enumerate(cases)).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = queries.secret_findings(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row.spans for row in findings] == list(cases.values())
    assert findings[0].base_sha256 == sha256(b"assign:3:28,hex:12:28").hexdigest()
