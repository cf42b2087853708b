"""Tests for client-specific pipeline hooks."""

import pytest
from pyspark.sql import functions as F

from campaignmart.errors import ClientError
from campaignmart.hooks import Hooks, Stage
from tests.support import create_df, rows


@pytest.fixture
def table(spark):
    return create_df(spark, "client string, value int", [("a", 1), ("b", 1), ("c", 1)])


def make_column_hook(column_name: str, expression: str):
    return lambda df, *context: df.withColumn(column_name, F.expr(expression))


def test_returns_input_unchanged_when_stage_has_no_hooks(table):
    assert (
        Hooks()
        .register("other", Stage.DONORS, make_column_hook("value", "0"), ["a"])
        .apply(Stage.GIFT_CODES, table)
        is table
    )


def test_hooks_run_per_client_in_registration_order(table):
    hooks = (
        Hooks()
        .register(
            "add", Stage.GIFT_CODES, make_column_hook("value", "value + 1"), ["a", "b"]
        )
        .register(
            "multiply",
            Stage.GIFT_CODES,
            make_column_hook("tenfold", "value * 10"),
            ["a"],
        )
    )
    assert rows(hooks.apply(Stage.GIFT_CODES, table)) == [
        ("a", 2, 20),
        ("b", 2, None),
        ("c", 1, None),
    ]


def test_hook_context_is_filtered_to_registered_clients(table):
    hooks = Hooks().register(
        "count",
        Stage.DONORS,
        lambda df, gifts_df: df.withColumn("n", F.lit(gifts_df.count())),
        ["a"],
    )
    assert rows(hooks.apply(Stage.DONORS, table, table), "n") == [
        (None,),
        (None,),
        (1,),
    ]


@pytest.mark.parametrize(
    "expression", ["no_such_column", "int(raise_error('bad row'))"]
)
def test_optional_hook_is_skipped_on_analysis_or_runtime_error(table, expression):
    hooks = (
        Hooks()
        .register(
            "broken",
            Stage.DONORS,
            make_column_hook("value", expression),
            ["a"],
            optional=True,
        )
        .register("next", Stage.DONORS, make_column_hook("value", "value + 1"), ["a"])
    )
    assert rows(hooks.apply(Stage.DONORS, table)) == [("a", 2), ("b", 1), ("c", 1)]
    assert [(failure.clients, failure.hook.name) for failure in hooks.failures] == [
        ({"a"}, "broken")
    ]


def test_required_hook_failure_raises_error_with_affected_clients(table):
    hooks = Hooks().register(
        "broken", Stage.DONORS, make_column_hook("value", "no_such_column"), ["a", "b"]
    )
    with pytest.raises(ClientError, match="hook broken failed") as exc_info:
        hooks.for_clients(["b", "c"]).apply(Stage.DONORS, table)
    assert exc_info.value.clients == {"b"}
