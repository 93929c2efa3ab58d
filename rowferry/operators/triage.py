"""Classification of database errors as retryable or permanent, using ordered rules.

An error has `backend`, `error_type`, `error_code`, `sql_state` and `message`. A rule has `rule_id`, `stage`,
`backend` (null matches any), `tested_field`, `comparison`, `token` and `retryable`. Text matching is literal and
case-insensitive, and the matching rule with the lowest ID takes precedence.
"""

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    when,
)

from rowferry.functions.collections import evaluate_once
from rowferry.functions.connection_rules import normalize_backend
from rowferry.functions.retry_rules import DEFAULT_RULES
from rowferry.workspace import materialise

RULES_PER_PASS = 500

_FIELDS = ("error_type", "error_code", "sql_state", "text")
_COMPARISONS = {
    "equals": "{} = {}",
    "prefix": "startswith({}, {})",
    "contains": "contains({}, {})",
}
_CLASSIFICATION_SCHEMA = "struct<rule_id: bigint, stage: string, retryable: boolean>"


def classify(
    errors_df: DataFrame,
    rules_df: DataFrame | None = None,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add the first matching rule's `rule_id`, `stage` and `retryable`, and normalize `backend`.

    Unmatched errors get the stage 'unknown' and are not retryable. Rules are compiled into a CASE expression, so
    errors are classified map-side, without a join. Rules are fetched `rules_per_pass` at a time, and larger rule
    sets take additional passes. If `rules_df` is omitted, the built-in rules from `retry_rules` apply.
    """
    text = concat("error_type", lit(": "), coalesce("message", lit("")))
    lowercase_cols = {
        f"_{field}": lower(text if field == "text" else field) for field in _FIELDS
    }
    classified_df = errors_df.withColumns(
        {
            **lowercase_cols,
            "backend": normalize_backend(col("backend")),
            "_verdict": lit(None).cast(_CLASSIFICATION_SCHEMA),
        }
    )
    for page_index, page in enumerate(
        [_built_in_rules()]
        if rules_df is None
        else _paginate_rules(rules_df, rules_per_pass)
    ):
        classified_df = (
            materialise(classified_df) if page_index else classified_df
        ).withColumn(
            "_verdict", evaluate_once(coalesce("_verdict", _first_match(page)))
        )
    classification = col("_verdict")
    return classified_df.withColumns(
        {
            "rule_id": classification["rule_id"],
            "stage": coalesce(classification["stage"], lit("unknown")),
            "retryable": coalesce(classification["retryable"], lit(False)),
        }
    ).drop("_verdict", *lowercase_cols)


def rule_scorecard(classified_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Evaluate each rule against the observed outcomes of the distinct errors it classified.

    `finding` is 'unused' if the rule classified no errors, 'untested' if no outcome is known, 'contradicted' if most
    known outcomes disagree with it, and 'sound' otherwise.
    """
    outcomes_df = classified_df.groupBy("rule_id").agg(
        count("*").alias("errors"),
        count("recovered").alias("labelled"),
        count_if(col("recovered") == col("retryable")).alias("borne_out"),
    )
    finding = (
        when(col("errors") == 0, "unused")
        .when(col("labelled") == 0, "untested")
        .when(col("borne_out") * 2 < col("labelled"), "contradicted")
        .otherwise("sound")
    )
    scored_df = rules_df.select("rule_id", "stage", "retryable").join(
        outcomes_df, "rule_id", "left"
    )
    return scored_df.fillna(0).withColumn("finding", finding)


def _built_in_rules() -> list[Row]:
    numbered_rules = enumerate(DEFAULT_RULES, 1)
    return [
        Row(rule_id=rule_id, comparison=None, token=rule.pattern, **rule._asdict())
        for rule_id, rule in numbered_rules
    ]


def _paginate_rules(rules_df: DataFrame, page_size: int) -> Iterator[Sequence[Row]]:
    valid_df = rules_df.filter(
        col("tested_field").isin(*_FIELDS) & col("comparison").isin(*_COMPARISONS)
    )
    remaining_df = valid_df = valid_df.withColumns(
        {"backend": lower("backend"), "token": lower("token")}
    )
    while page := remaining_df.orderBy("rule_id").limit(page_size).collect():
        yield page
        if len(page) < page_size:
            return
        remaining_df = valid_df.filter(col("rule_id") > page[-1].rule_id)


def _first_match(rules: Sequence[Row]) -> Column:
    def build_when_clause(rule: Row) -> str:
        template = _COMPARISONS.get(rule.comparison, "regexp_like({}, {})")
        condition = template.format(f"_{rule.tested_field}", _text_literal(rule.token))
        return f"WHEN {condition} THEN struct({rule.rule_id:d}L, {_text_literal(rule.stage)}, {rule.retryable})"

    case_exprs = []
    for backend, backend_rules in itertools.groupby(rules, lambda rule: rule.backend):
        case_expr = expr(
            f"CASE {' '.join(map(build_when_clause, backend_rules))} END"
        ).cast(_CLASSIFICATION_SCHEMA)
        case_exprs.append(
            case_expr if backend is None else when(col("backend") == backend, case_expr)
        )
    return coalesce(*case_exprs)


def _text_literal(text: str) -> str:
    """Encode rule text as a hex literal to prevent SQL injection."""
    return f"string(X'{text.encode().hex()}')"
