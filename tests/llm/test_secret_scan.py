import re

from hypothesis import given, settings
from hypothesis import strategies as st

from taxaforge.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
    index_documents,
)
from taxaforge.llm.trigram_index import build_trigram_query
from tests.llm.texts import (
    create_documents_df,
    random_text,
    sort_rows,
    with_edge_case_rows,
)

# All credentials in this file are fake and used only for testing.
HEX_SECRET = "0123456789abcdef" * 2
TEXTS = [
    f'é😀 token = "{HEX_SECRET}" and PassWD:"short" then API_KEY=abcdefgh',
    f"AKIA{'A' * 11} AKIA{'B' * 12} akia{'c' * 12} {HEX_SECRET[1:]} {HEX_SECRET.upper()}",
    "secret=token:12345678 apikey' : 'x.y-z_1/2+",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} ftp://name:made-up@host Bearer {'t' * 24}",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "tok ken oke pas wd",
    f"{random_text(200_000, 1)} password=at-the-very-end",
]


def collect_spans(df):
    return sort_rows((row.doc_id, list(map(tuple, row.spans))) for row in df.collect())


def brute_force_scan(rows, rules):
    for doc_id, text in rows:
        spans = [
            (match.start(), rule_index, rule.kind, match.end())
            for rule_index, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, text or "", re.ASCII)
            if len(match[rule.group]) >= rule.min_chars
        ]
        yield doc_id, [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_indexed_scan_matches_full_scan(spark):
    rows = with_edge_case_rows(TEXTS)
    actual = collect_spans(find_secrets(create_documents_df(spark, rows)))
    assert actual == sort_rows(brute_force_scan(rows, BASE_RULES + FORMAT_RULES))
    spans_by_doc_id = dict(actual)
    assert spans_by_doc_id[0] == [
        ("assign", 3, 44),
        ("hex", 12, 44),
        ("assign", 70, 86),
    ]
    assert spans_by_doc_id[1] == [("access", 16, 32)]
    kinds = [kind for kind, _, _ in spans_by_doc_id[3] + spans_by_doc_id[4]]
    assert kinds == [
        "github_token",
        "slack_token",
        "url_password",
        "bearer",
        "private_key",
    ]


def test_full_index_supports_new_rules_and_prunes_scanned_documents(spark):
    docs_df = create_documents_df(spark, rows := with_edge_case_rows(TEXTS[:-1]))
    rules = [
        SecretRule("scheme", r"(ht|f)tps?://\w+"),
        SecretRule("accent", "é😀"),
        SecretRule("digits", r"\d{12}"),
    ]
    index_df = index_documents(docs_df)
    assert collect_spans(find_secrets(docs_df, rules, index_df)) == sort_rows(
        brute_force_scan(rows, rules)
    )
    empty_index_result_df = find_secrets(docs_df, rules, index_df.limit(0))
    assert collect_spans(empty_index_result_df) == sort_rows(
        brute_force_scan(rows, rules[2:])
    )


def trigrams(text):
    text_bytes = text.encode().lower()
    return frozenset(
        int.from_bytes(text_bytes[i : i + 3], "little")
        for i in range(len(text_bytes) - 2)
    )


def test_builds_expected_trigram_queries():
    assert build_trigram_query("api_?key") == {trigrams("apikey"), trigrams("api_key")}
    assert build_trigram_query(r"\bAKIA\w+xyz") == {trigrams("akia") | trigrams("xyz")}
    assert (
        build_trigram_query("[0-9a-f]{32,}") is None
        and build_trigram_query("token|id") is None
    )


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["abc", "Ab", "c", "é", "[ab]", "[^a]", ".", "[a-c]", "(?i:bca)"]),
    lambda children: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})?{}", "({})+{}", "({})*{}", "({}){{2}}{}"]
        ),
        children,
        children,
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None, database=None)
@given(REGEX_STRATEGY, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcABCé"))
    query = build_trigram_query(pattern)
    assert query is None or any(term <= trigrams(text) for term in query)


def test_empty_table(spark):
    assert find_secrets(create_documents_df(spark, [])).isEmpty()
