import datetime as dt
import hashlib
import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql.functions import lit

from newsloom.llm import queries
from newsloom.llm.__main__ import main
from newsloom.llm.corpus import read_table
from newsloom.llm.pseudonyms import ROUNDS, feistel, pseudonymize
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support.compare import evaluate_column_function, collect_sorted_tuples

# All samples are synthetic or published test values.
PII_SAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["078-05-1120", "899-99-9999"],
    "ipv4": ["192.0.2.17", "8.255.100.99"],
    "date": ["2020-02-29", "29.02.2020", "1999/12/31", "31/01/1900"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958"],
    "email": ["jo.renée42@mail.example.org"],
}
NON_PII_SAMPLES = [
    "4111111111111112 and 41111111111111111111111",
    "DE88370400440532013000",
    "666-05-1120 078-00-1120",
    "256.1.1.1 1.2.3.4.5 01.2.3.4",
    "2021-02-29 1850-01-01 13/13/2020",
    "version 2.0, 12 apples, a4111111111111111, @home",
]


def pseudonymize_texts(spark, texts, secret="one", **options):
    result_df = pseudonymize(documents(spark, texts).coalesce(1), secret, **options)
    return [
        row[1:] for row in collect_sorted_tuples(result_df, "doc_id", "text", "pii")
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def luhn_remainder(number):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10


def test_feistel_is_invertible_permutation_of_domain(spark):
    domain = [list(value) for value in itertools.product(range(3), range(10), range(7))]

    def apply_feistel(values, inverse):
        def permute(value):
            return feistel(b"key", value, lit([3, 10, 7]), inverse)

        return evaluate_column_function(spark, permute, values, "array<int>")

    outputs = apply_feistel(domain, False)
    assert sorted(outputs) == domain and apply_feistel(outputs, True) == domain
    assert sum(output == value for output, value in zip(outputs, domain)) < 8


def test_preserves_format_and_round_trips_for_all_pii_types(spark):
    cases = [(kind, value) for kind, values in PII_SAMPLES.items() for value in values]
    texts = [f"👩 see {value}. Again:\n({value})" for _, value in cases]
    results = pseudonymize_texts(spark, texts)
    for (kind, value), (text, pii) in zip(cases, results):
        pseudonym = pii[0].pseudonym
        assert (
            text == f"👩 see {pseudonym}. Again:\n({pseudonym})" and pseudonym != value
        )
        assert [(entry.kind, text[entry.start : entry.end]) for entry in pii] == [
            (kind, pseudonym)
        ] * 2
        assert re.sub(r"\w", "_", pseudonym) == re.sub(r"\w", "_", value)
    restored = pseudonymize_texts(spark, [text for text, _ in results], inverse=True)
    assert [text for text, _ in restored] == texts


def test_pseudonyms_are_valid_and_distinct(spark):
    rng = random.Random(1)
    payloads = {f"5{rng.randrange(10**14):014}" for _ in range(300)}
    cards = [f"{payload}{-luhn_remainder(payload + '0') % 10}" for payload in payloads]
    dates = [str(dt.date(2020, 1, 1) + dt.timedelta(i)) for i in range(300)]
    addresses = [f"10.0.{i % 2}.{i // 2}" for i in range(300)]
    results = pseudonymize_texts(
        spark, [", ".join(values) for values in (cards, dates, addresses)]
    )
    cards, dates, addresses = (set(text.split(", ")) for text, _ in results)
    assert (
        [len(pii) for _, pii in results]
        == [len(cards), len(dates), len(addresses)]
        == [300] * 3
    )
    assert not any(map(luhn_remainder, cards))
    assert all(1900 <= dt.date.fromisoformat(date).year < 2100 for date in dates)
    assert all(
        int(octet) < 256 for address in addresses for octet in address.split(".")
    )


def test_pseudonyms_are_consistent_across_formats_but_differ_by_secret(spark):
    texts = [
        *PII_SAMPLES["card"][:2],
        *PII_SAMPLES["phone"][:2],
        *PII_SAMPLES["date"][:2],
    ]
    card, spaced_card, phone, national_phone, iso_date, dotted_date = (
        text for text, _ in pseudonymize_texts(spark, texts)
    )
    assert (
        card == extract_digits(spaced_card)
        and extract_digits(phone) == f"1{extract_digits(national_phone)}"
    )
    assert iso_date.split("-") == dotted_date.split(".")[::-1]
    assert pseudonymize_texts(spark, texts[:1], "two")[0][0] != card


def test_detects_pii_adjacent_to_unspaced_scripts_invalid_matches_and_dashes(spark):
    annotated_texts = [
        "โทร<202-555-0143>ครับ",
        "บัตร<4111111111111111>",
        "电话<202-555-0143>",
    ]
    annotated_texts += [
        "<иван@example.org>",
        "ติดต่อ<jo@example.org>ครับ",
        "<สมชาย9@example.org>",
    ]
    annotated_texts += ["<192.0.2.1>-<192.0.2.9>", "<01.02.2020>-<03.02.2020>"]
    annotated_texts += [
        "<4000 0000 0000 0002> <4000 0000 0000 0002>",
        "2020 <4111 1111 1111 1111>",
    ]
    texts = [re.sub("[<>]", "", text) for text in annotated_texts]
    results = pseudonymize_texts(spark, texts)
    for annotated_text, text, (_, pii) in zip(annotated_texts, texts, results):
        assert [text[entry.start : entry.end] for entry in pii] == re.findall(
            "<(.*?)>", annotated_text
        )
        assert all(entry.pseudonym not in text for entry in pii)
    assert re.fullmatch("[а-ѿ]{4}@example.org", results[3][0])
    restored = pseudonymize_texts(
        spark, [text for text, _ in results[:-1]], inverse=True
    )
    assert [text for text, _ in restored] == texts[:-1]


def test_feistel_matches_python_reference(spark):
    def spark_hash(text: str, number: int) -> int:
        seed = xxhash.xxh64_intdigest(text, 42)
        return int.from_bytes(
            xxhash.xxh64_digest(number.to_bytes(4, "little"), seed), signed=True
        )

    def reference_feistel(digits):
        for round_index in range(ROUNDS):
            message = str(
                [round_index, *radices, *digits[1 - round_index % 2 :: 2]]
            ).encode()
            digest = hashlib.sha256(b"key" + message).hexdigest()
            for i in range(round_index % 2, len(digits), 2):
                digits[i] = (digits[i] + spark_hash(digest, i)) % radices[i]
        return digits

    rng = random.Random(2)
    radices = [10, 898, 26, 2, 10]
    values = [list(map(rng.randrange, radices)) for _ in range(50)]
    actual = evaluate_column_function(
        spark, lambda x: feistel(b"key", x, lit(radices)), values, "array<int>"
    )
    assert actual == list(map(reference_feistel, values))


def test_cli_requires_secret(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "pseudonymized_texts",
                "--tables",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
            ]
        )


def test_values_failing_validation_are_unchanged(spark):
    assert pseudonymize_texts(spark, NON_PII_SAMPLES) == [
        (text, []) for text in NON_PII_SAMPLES
    ]


def test_report_changes_only_pii_spans_and_uses_no_python_udfs(spark, data_dir, stored):
    report_df = queries.pseudonymized_texts(spark, data_dir)
    # The report repartitions the single-split sample table round-robin. The operator adds no shuffle.
    forbidden_plan_nodes = "Python|Arrow|Exchange(?! RoundRobin)"
    assert not re.search(
        forbidden_plan_nodes, report_df._jdf.queryExecution().toString()
    )
    pseudonymized_df = pseudonymize(read_table(spark, data_dir, "documents"), "any")
    assert not re.search(
        "Python|Arrow|Exchange", pseudonymized_df._jdf.queryExecution().toString()
    )
    results_by_id = {row.doc_id: row for row in report_df.collect()}
    assert sum(row.n_replaced for row in results_by_id.values()) > 10
    for row in filter(lambda row: row["text"], stored("documents")):
        result = results_by_id[row["doc_id"]]
        spans = [
            range(int(start), int(end))
            for start, end in re.findall(r":(\d+):(\d+)", result.spans)
        ]
        char_pairs = enumerate(zip(row["text"], result.text, strict=True))
        assert {i for i, (a, b) in char_pairs if a != b} <= set(itertools.chain(*spans))
        known_pii = re.findall(
            r"\+1 \(\d+\) \d+-\d+|[\w.]+@[\w.]+|\d+\.\d+\.\d+\.\d+", row["text"]
        )
        assert not any(value in result.text for value in known_pii)


def test_handles_edge_case_rows_many_matches_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    result_df = pseudonymize(docs, "one")
    assert result_df.columns == docs.columns and collect_sorted_tuples(
        result_df, "pii"
    ) == [([],)] * len(EDGE_CASE_ROWS)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == collect_sorted_tuples(
        docs, "doc_id", "text"
    )
    ((text, pii),) = pseudonymize_texts(spark, ["é 192.0.2.17 " * 20_000])
    assert text == f"é {pii[0].pseudonym} " * 20_000
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(docs, "")
