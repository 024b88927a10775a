"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from ordertrace import jobs
from ordertrace.operators import correlate as C
from tests.builders import base_tables, sources


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name",
    ["order_summary", "order_journey", "unified_lines", "stage_rollup", "program_funnel", "search_orders"],
)
def test_no_python_and_no_cartesian(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_count_reads_only_the_key_columns(spark, folder):
    text = plan_text(jobs.order_count(spark, folder))
    assert "ReadSchema: struct<customer_order_reference_nbr:string,file_name:string>" in text or (
        "struct<customer_order_reference_nbr:string,file_name:string>" in text
    )


def test_summary_aggregates_map_side(spark, folder):
    text = plan_text(jobs.order_summary(spark, folder))
    assert "partial_max" in text and "partial_collect_list" in text


def shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan_text(df))


def test_stalled_orders_gather_interface_rows_by_step_once(spark, folder):
    keys = shuffle_keys(jobs.stalled_orders(spark, folder))
    assert len([k for k in keys if "step_key" in k]) == 1


@pytest.mark.parametrize("name", ["step_lines", "line_diagnostics"])
def test_lines_meet_their_steps_by_order_alone(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert "ExistingRDD" not in text  # matched lines are not stored again
    assert len([k for k in re.findall(r"hashpartitioning\(([^)]*)\)", text) if "step" in k]) == 1


def test_invoice_facts_are_not_shuffled_to_be_compared(spark, folder):
    assert not [keys for keys in shuffle_keys(jobs.invoice_facts(spark, folder)) if "line_creation_date" in keys and "trx_number" in keys]


def test_repeated_invoices_and_lines_give_one_fact(spark):
    once = base_tables()
    twice = {name: rows * 2 for name, rows in once.items()}
    facts, again = (C.invoice_facts(sources(spark, **t)).collect() for t in (once, twice))
    assert len(facts) == 1 and again == facts
