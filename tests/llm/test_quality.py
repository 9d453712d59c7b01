"""Tests for text metrics, the quality table, policies and ablations against hand-computed values."""

import pytest

from landfall.llm.quality import (
    BASE_POLICY,
    Rule,
    apply_policy,
    build_quality_table,
    mask_of,
    compute_text_metrics,
    rule_ablations,
)
from tests.llm.corpora import collect_sorted_by_id, documents, generate_text
from tests.support import get_physical_plan, collect_sorted

EXPECTED_FAILURES = {
    generate_text(0, 20_000): [],
    None: ["too_short"],
    generate_text(1, 49): ["too_short"],
    generate_text(1, 50): [],
    " ".join([generate_text(2, 40)] * 2): ["repetitive"],
    generate_text(3, 80).upper(): ["shouting"],
    generate_text(3, 10).upper(): ["too_short", "shouting"],
    generate_text(4, 80).replace(" ", "$$$ "): ["symbol_heavy", "few_letters"],
    "\n".join(f"- {generate_text(n, 20)}" for n in range(5)): ["bullet_list"],
    "\n".join(f"- {generate_text(n, 20)}..." for n in range(5)): [
        "bullet_list",
        "trailing_off",
    ],
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("quality") / "ledger"
    return build_quality_table(
        documents(spark, enumerate(EXPECTED_FAILURES)), str(output_dir)
    )


def test_computes_text_metrics(spark):
    rows = [
        (None, None),
        (1, " \n\t\n \n"),
        (2, "a a a"),
        (3, "a a a a"),
        (3, "a a a a"),
        (4, "x y z q x y z\nx y z q x y z \nx y z q x y z\n\n\nend"),
        (5, "<é\U0001f600> #1 &|"),
    ]
    metrics_df = compute_text_metrics(documents(spark, rows))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    assert collect_sorted(metrics_df, *columns) == [
        (None, 0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0, 0),
        (2, 3, 3, 0, 0, 0),
        (3, 4, 4, 0, 0, 4),
        (3, 4, 4, 0, 0, 4),
        (4, 22, 24, 0, 1, 21),
        (5, 2, 9, 5, 0, 0),
    ]
    plan = get_physical_plan(metrics_df)
    # Expect two regex scans of the text: one for words and one for special characters.
    assert plan.count("regexp_extract_all(text") == 2
    assert "Exchange" not in plan and "Python" not in plan


def test_each_failed_rule_sets_its_bit(ledger):
    assert [row["failed_rules"] for row in collect_sorted_by_id(ledger)] == list(
        map(mask_of, EXPECTED_FAILURES.values())
    )


def test_policies_keep_different_documents_from_same_quality_table(ledger):
    def get_kept_ids(verdicts_df):
        return [
            row["doc_id"] for row in collect_sorted_by_id(verdicts_df) if row["kept"]
        ]

    assert get_kept_ids(apply_policy(ledger, BASE_POLICY)) == [0, 3, 5, 7, 8, 9]
    assert get_kept_ids(apply_policy(ledger)) == [0, 3, 8]


def test_ablations_report_rejections_unique_to_each_rule(ledger):
    ablations = {
        (row.policy_version, row.rule): row[2:]
        for row in rule_ablations(ledger).collect()
    }
    assert ablations[1, "too_short"] == (6, 3, 3, 59, 0, mask_of(["shouting"]))
    assert ablations[2, "too_short"] == (3, 3, 2, 49, 0, mask_of(["shouting"]))
    assert ablations[2, "trailing_off"] == (
        3,
        1,
        1,
        105,
        *[mask_of(["bullet_list"])] * 2,
    )
    assert ablations[2, "few_letters"][1:3] == (1, 0)
    assert ablations[2, "repeated_lines"] == (3, 0, 0, 0, None, None)


def test_empty_input_returns_empty_quality_table(spark):
    quality_df = build_quality_table(documents(spark, []))
    assert apply_policy(quality_df).isEmpty() and rule_ablations(quality_df).isEmpty()


def test_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        build_quality_table(
            documents(spark, []), rules=[Rule(1, "a", "true"), Rule(1, "b", "true")]
        )
