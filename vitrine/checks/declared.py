"""Checks declared as data.

Teams usually keep their tests next to the model definition as a list of entries
(name of the check, column, arguments, where filter, severity and thresholds).
:func:`run_declared` turns such a list into one :class:`~vitrine.checks.suite.CheckSuite`
run and returns the report; :func:`failing_rows` gives each check's violating rows.

Example::

    specs = [
        {"check": "not_null", "column": "objectID"},
        {"check": "unique", "column": "objectID", "severity": "warn"},
        {"check": "accepted_values", "column": "classification", "values": ["Prints", "Drawings"]},
        {"check": "values_between", "column": "objectBeginDate", "min_value": -5000, "max_value": 2100,
         "where": "objectBeginDate IS NOT NULL", "warn_if": ">10", "error_if": ">100"},
    ]
    run_declared(objects, specs).show()
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.checks import aggregates as A
from vitrine.checks import rows as R
from vitrine.checks import series as S
from vitrine.checks.suite import CheckSuite, FrameCheck, Thresholds

# Check name -> (function, name of its column argument or None).  Each function takes the
# DataFrame first and returns the violating rows or groups.
CHECKS: dict[str, tuple[Callable[..., DataFrame], str | None]] = {
    "not_null": (R.not_null, "column"),
    "null": (R.values_null, "column"),
    "unique": (R.unique, "column"),
    "accepted_values": (lambda df, column, values, **kw: R.values_in_set(df, column, values, **kw), "column"),
    "not_accepted_values": (lambda df, column, values, **kw: R.values_not_in_set(df, column, values, **kw),
                            "column"),
    "values_between": (R.values_between, "column"),
    "expression_is_true": (R.expression_is_true, None),
    "expression_between": (R.expression_between, None),
    "not_empty_string": (R.not_empty_string, "column"),
    "value_lengths_between": (R.value_lengths_between, "column"),
    "like_patterns": (R.match_like_patterns, "column"),
    "regex": (R.match_regex, "column"),
    "pair_greater_than": (R.pair_a_greater_than_b, None),
    "pair_equal": (R.pair_values_equal, None),
    "pair_in_set": (R.pair_values_in_set, None),
    "unique_within_record": (R.unique_within_record, None),
    "compound_unique": (A.compound_unique, None),
    "unique_combination": (A.unique_combination, None),
    "at_least_one": (A.at_least_one, "column"),
    "not_constant": (A.not_constant, "column"),
    "not_null_proportion": (A.not_null_proportion, "column"),
    "statistic_between": (A.stat_between, "column"),
    "distinct_count": (A.distinct_count, "column"),
    "proportion_unique_between": (A.proportion_unique_between, "column"),
    "row_count_between": (A.row_count_between, None),
    "row_count_equal": (A.row_count_equal, None),
    "multicolumn_sum_equal": (A.multicolumn_sum_equal, None),
    "distinct_values_in_set": (A.distinct_values_in_set, "column"),
    "distinct_values_contain_set": (A.distinct_values_contain_set, "column"),
    "distinct_values_equal_set": (A.distinct_values_equal_set, "column"),
    "most_common_value_in_set": (A.most_common_value_in_set, "column"),
    "consistent_casing": (A.consistent_casing, "column"),
    "sequential_values": (S.sequential_values, "column"),
    "values_increasing": (S.values_increasing, "column"),
    "mutually_exclusive_ranges": (S.mutually_exclusive_ranges, None),
    "recency": (S.recency, None),
    "recent_data": (S.recent_data, "column"),
    "data_for_every_n_datepart": (S.data_for_every_n_datepart, None),
    "within_n_stdevs": (S.within_n_stdevs, "column"),
}

_SUITE_KEYS = ("check", "name", "column", "where", "severity", "warn_if", "error_if")


def _frame_check(spec: dict) -> FrameCheck:
    kind = spec["check"]
    if kind not in CHECKS:
        raise ValueError(f"unknown check {kind!r}; known: {', '.join(sorted(CHECKS))}")
    fn, column_arg = CHECKS[kind]
    args = {k: v for k, v in spec.items() if k not in _SUITE_KEYS}
    column = spec.get("column")
    if column_arg and column is None:
        raise ValueError(f"check {kind!r} needs a column")
    name = spec.get("name") or (f"{kind}_{column}" if column else kind)

    def violations(df: DataFrame) -> DataFrame:
        return fn(df, column, **args) if column_arg else fn(df, **args)

    thresholds = None
    if any(k in spec for k in ("severity", "warn_if", "error_if")):
        thresholds = Thresholds(severity=spec.get("severity", "error"), warn_if=spec.get("warn_if", "!=0"),
                                error_if=spec.get("error_if", "!=0"))
    where = F.expr(spec["where"]) if spec.get("where") else None
    return FrameCheck(name, violations, where=where, thresholds=thresholds)


def suite_from_specs(specs: Sequence[dict]) -> CheckSuite:
    """A suite whose checks use their own thresholds (default: error on any failure)."""
    checks = []
    for spec in specs:
        check = _frame_check(spec)
        if check.thresholds is None:
            check.thresholds = Thresholds()
        checks.append(check)
    return CheckSuite(frame_checks=checks)


def run_declared(df: DataFrame, specs: Sequence[dict]) -> DataFrame:
    """(check_name, failures, status) for each declared check, in declaration order."""
    return suite_from_specs(specs).run(df)


def failing_rows(df: DataFrame, specs: Sequence[dict]) -> dict[str, DataFrame]:
    """Violating rows (or groups) of each declared check, by check name."""
    return suite_from_specs(specs).failing_rows(df)
