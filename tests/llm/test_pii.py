"""Test PII detection against reference regexes, and masking of disclosing terms on handwritten cases.

All names, addresses and numbers in these tests are fictitious.
"""

import hashlib
import math
import random
import re
from collections import Counter

from tests.compare import get_physical_plan, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_doc_ids, random_text, table
from watchloom.llm import queries
from watchloom.llm.inputs import DOCUMENTS
from watchloom.llm.pii import sanitize


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_term_spans(texts):
    """Return the spans of disclosing terms, scoring co-occurring entity-word pairs by pointwise mutual information."""
    spans = list(map(brute_force, texts))
    entities = [
        {kind + text[start:end].lower() for kind, start, end in doc_spans}
        for text, doc_spans in zip(texts, spans)
    ]
    words = [set(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    entity_doc_freq, word_doc_freq = (
        Counter(item for doc_items in item_sets for item in doc_items)
        for item_sets in (entities, words)
    )
    cooccurrences = Counter(
        (entity, word)
        for doc_entities, doc_words in zip(entities, words)
        for entity in doc_entities
        for word in doc_words
    )

    def is_disclosing(entity, word):
        prior = entity_doc_freq[entity] / len(texts)
        pmi = math.log(
            (cooccurrences[entity, word] + 0.25 * prior)
            / (word_doc_freq[word] + 0.25)
            / prior
        )
        return pmi >= -0.9 * math.log(prior)

    return [
        [
            word.span()
            for word in re.finditer(r"[^\W_]+", text if doc_entities else "")
            if any(is_disclosing(entity, word[0].lower()) for entity in doc_entities)
            and not any(
                start <= word.start() and word.end() <= end
                for _, start, end in doc_spans
            )
        ]
        for text, doc_entities, doc_spans in zip(texts, entities, spans)
    ]


def entity_spans(row):
    return [tuple(span)[:3] for span in row.spans if span.kind != "term"]


def test_entities_match_reference_regexes(spark):
    rng = random.Random(7)
    parts = [
        "a@b.c",
        "x_y@",
        "@",
        ".",
        "-",
        " ",
        "+",
        "🙂",
        "é",
        "1.2.3.4",
        "255",
        "256",
        "0" * 12,
    ]
    parts += ["4111 1111 1111 1111", "+1 (555) 010-0000", "7", "q", "\n", "(", "%"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)),
    ]
    actual = {
        row.doc_id: entity_spans(row)
        for row in sanitize(table(spark, with_doc_ids(texts))).collect()
    }
    assert actual == dict(enumerate(map(brute_force, texts)))


def test_handles_long_repetitive_text_and_many_entities(spark):
    texts = [
        "a" * 300_000 + " b@c.d",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "🙂 9.9.9.9 " * 3000,
    ]
    result_rows = (
        sanitize(table(spark, with_doc_ids(texts))).orderBy("doc_id").collect()
    )
    assert entity_spans(result_rows[3]) == brute_force(texts[3])
    assert [row.sanitized_text for row in result_rows] == [
        "a" * 300_000 + " [EMAIL]",
        texts[1],
        "[EMAIL]",
        "🙂 [IP] " * 3000,
    ]


def test_generalizes_or_removes_disclosing_terms(spark, no_broadcasts):
    rng = random.Random(8)
    filler = random_text(rng, 40)
    background = [
        f"write to the market line {random_text(rng, 5)}" for _ in range(200)
    ] + [filler] * 3
    pii_texts = [
        f"Write to Marlow Qixby mq@example.com {filler} QIXBY",
        "to marlow qixby: mq@example.com",
    ]
    docs = with_doc_ids(pii_texts + background) + [
        (900, "Zuvek zv@example.com"),
        (901, "the +4111111111119 line"),
    ]
    sanitized_df = sanitize(table(spark, docs))
    texts = dict(rows(sanitized_df, "doc_id", "sanitized_text"))
    assert texts.pop(0) == f"Write to Mar*  [EMAIL] {filler} "
    assert texts.pop(1) == "to mar* : [EMAIL]"
    # A name that occurs only once is also masked, and overlapping spans are replaced together.
    assert (texts.pop(900), texts.pop(901)) == (" [EMAIL]", "the [PHONE] line")
    assert list(texts.values()) == background
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sanitized_df))


def test_lower_disclosure_threshold_masks_less_informative_terms(spark):
    # The IP address occurs in 2 of 64 documents (5 bits). "Orvik" occurs in 8, so it discloses 3 of those bits.
    docs = table(
        spark, with_doc_ids(["Orvik 10.0.0.1"] * 2 + ["Orvik"] * 6 + ["other"] * 56)
    )
    for disclosure, expected in ((0.61, "Orvik [IP]"), (0.59, " [IP]")):
        assert rows(sanitize(docs, disclosure=disclosure), "doc_id", "sanitized_text")[
            0
        ] == (0, expected)


def test_smoothing_discounts_rare_cooccurrences(spark):
    docs = table(
        spark,
        with_doc_ids(["Zuvek 10.0.0.1"] + ["Orvik 10.0.0.2"] * 8 + ["other"] * 191),
    )
    for disclosure, expected in ((0.9, " [IP]"), (0.98, "Zuvek [IP]")):
        actual = rows(sanitize(docs, disclosure=disclosure), "doc_id", "sanitized_text")
        assert actual[:2] == [(0, expected), (1, " [IP]")]


def test_detects_disclosing_terms_anywhere_in_document(spark):
    body = random_text(random.Random(9), 100)
    cases = {
        f"Dear Zuvek, {body} zuvek@example.com": f"Dear , {body} [EMAIL]",
        "Qixby, 42 Elm St, card 4111 1111 1111 1111": ", 42 Elm St, card [CARD]",
        "card 4012888888881881": "card [CARD]",
        "card no5555555555554444x": "card [CARD]",
    }
    background = [f"Dear all, 42 Elm St, card {body}"] * 100
    actual = rows(
        sanitize(table(spark, with_doc_ids([*cases] * 2 + background))),
        "doc_id",
        "sanitized_text",
    )
    assert actual == with_doc_ids([*cases.values()] * 2 + background)


def test_pruning_does_not_miss_disclosing_terms(spark, no_broadcasts):
    rng = random.Random(10)

    def make_text():
        hosts = [int(200 ** rng.random()) for _ in range(rng.choice([0, 0, 1, 4]))]
        names = [f"name{host}" for host in hosts if rng.random() < 0.8]
        return " ".join(
            [*names, random_text(rng, 20), *(f"at 10.0.0.{host}" for host in hosts)]
        )

    texts = [make_text() for _ in range(1200)]
    result_rows = (
        sanitize(table(spark, with_doc_ids(texts))).orderBy("doc_id").collect()
    )
    expected = reference_term_spans(texts)
    assert any(expected)
    assert [
        [(span.start, span.end) for span in row.spans if span.kind == "term"]
        for row in result_rows
    ] == expected


def test_handles_edge_cases_and_empty_input(spark):
    docs = table(
        spark, [(None, "\N{BYTE ORDER MARK}1.1.1.1"), (1, None), (2, ""), (2, "")]
    )
    sanitized_df = sanitize(docs, keep=docs.columns)
    assert rows(sanitized_df, "doc_id", "row", "sanitized_text") == [
        (None, "extra", "\N{BYTE ORDER MARK}[IP]"),
        (1, "extra", None),
        (2, "extra", ""),
        (2, "extra", ""),
    ]
    assert sanitize(docs.limit(0)).isEmpty()


def test_sample_matches_reference_regexes(spark, sample_dir):
    texts = dict(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect())
    result_rows = queries.pii_spans(spark, sample_dir).collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        spans = brute_force(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
