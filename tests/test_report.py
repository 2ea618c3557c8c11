"""The one-row summary: pass rates, unmatched counts, judge mode and overall verdict."""

from __future__ import annotations

from ferryman.operators.checks import RULE_SCHEMA
from ferryman.plans.validation import COMPARISONS_SCHEMA, VERDICTS_SCHEMA, summarize


def _rules(spark, passed):
    return spark.createDataFrame([(f"r{i}", p, None, None, None, None, None)
                                  for i, p in enumerate(passed)], RULE_SCHEMA)


def test_summary_rates_and_modes(spark):
    comparisons = spark.createDataFrame([
        ("names", 1, "both", "a", "a", 1.0, True),
        ("names", 2, "both", "a", "b", 0.0, False),
        ("names", 3, "source_only", "a", None, None, False),
        ("statuses", 10, "target_only", None, "x", None, False),
    ], COMPARISONS_SCHEMA)
    verdicts = spark.createDataFrame([
        (1, 1, True, 0.9, "m", "ollama", "p"), (2, 1, False, 0.2, "o", "offline-fallback", "l"),
    ], VERDICTS_SCHEMA)
    row = summarize(_rules(spark, [True, False]), comparisons, verdicts).collect()[0]
    assert (row.total_rule_checks, row.passed_rule_checks, row.failed_rule_checks) == (2, 1, 1)
    assert row.semantic_name_pass_rate == 0.5
    assert row.semantic_status_pass_rate is None
    assert (row.name_unmatched, row.status_unmatched) == (1, 1)
    assert (row.llm_records_checked, row.llm_records_equivalent) == (2, 1)
    assert row.validation_agent == "mixed" and row.passed is False


def test_summary_without_verdicts(spark):
    empty_comparisons = spark.createDataFrame([], COMPARISONS_SCHEMA)
    empty_verdicts = spark.createDataFrame([], VERDICTS_SCHEMA)
    row = summarize(_rules(spark, [True]), empty_comparisons, empty_verdicts).collect()[0]
    assert row.validation_agent == "not_run" and row.passed is True
    assert row.llm_records_checked == 0 and row.semantic_name_pass_rate is None
