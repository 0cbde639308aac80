"""Tests for license detection: every name occurrence matches, and notices require key phrases."""

from snapledger.llm import plans
from snapledger.llm.license_templates import NOTICE_TEMPLATES
from snapledger.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    collect_rows,
    with_clashing_columns,
)
from tests.support import row_multiset


def assert_license_labels_match(spark, data_dir):
    expected = [
        brute_force.find_license_names(*row)
        for row in set(collect_rows(spark, data_dir))
    ]
    actual = plans.license_findings(spark, str(data_dir)).collect()
    assert row_multiset(row[:6] for row in actual) == row_multiset(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_license_names_in_sample_match_brute_force(spark, sample_dir):
    assert_license_labels_match(spark, sample_dir)


def test_license_names_in_edge_case_rows_match_brute_force(spark, tmp_path):
    texts = [
        "cc cc by by CC_BY",
        "MIT License",
        "license mit",
        "Apache\n--License; GNU general PUBLIC license, mit license",
        "gnu general license public",
        "submit license, MİT License, cc\u00a0by, apache licenses",
        f"{LONG_TEXT} cc by",
        "mit license " * 2_000,
    ]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (1, texts[1]), *EDGE_CASE_ROWS])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_license_labels_match(spark, tmp_path)


def test_finds_every_notice_at_its_start_offset(spark):
    rows = [
        (n, f"{generate_prose(n, 7)} {notice.text}. {generate_prose(-n)}")
        for n, notice in enumerate(NOTICE_TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert (7, NOTICE_TEMPLATES[row.doc_id].label, False, 1.0) in row.findings


def test_tolerates_notice_edits_only_outside_key_phrases(spark):
    notice = next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "bsd")
    rows = [
        (1, notice.replace("Redistribution", "Sharing")),
        (2, notice.replace("are per", "are not per")),
    ]
    findings = dict(
        scan_licenses(documents(spark, rows)).select("doc_id", "findings").collect()
    )
    assert [(finding.label, 0.3 < finding.score < 1) for finding in findings[1]] == [
        ("bsd", True)
    ]
    assert findings[2] == []


def test_finds_notice_from_key_phrases_alone(spark):
    short_forms = [
        ("lgpl", "Licensed under the GNU Lesser General Public License."),
        ("agpl", "Licensed under the GNU Affero General Public License."),
        ("mpl-2.0", "Licensed under the Mozilla Public License 2.0"),
        ("cc-by", "Shared as Creative Commons Attribution."),
    ]
    texts = [
        *(text for _, text in short_forms),
        "A lesser public, Mozilla and a general license",
    ]
    actual = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", "findings.label"
    )
    assert {
        (doc_id, label) for doc_id, labels in actual.collect() for label in labels
    } == set(enumerate(label for label, _ in short_forms))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
