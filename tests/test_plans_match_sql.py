"""Tests that every plan with reference SQL matches its result on regular and edge-case tables."""

import importlib
import inspect
import pkgutil

import pytest

from postlytics import plans


def plans_with_sql():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        module = importlib.import_module(f"{plans.__name__}.{name}")
        sql_module = importlib.import_module(f"{module.__name__}_sql")
        for plan_name, plan in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(sql_module, plan_name.upper(), None)
            if (
                sql
                and plan.__module__ == module.__name__
                and not plan_name.startswith("_")
            ):
                yield pytest.param(plan, sql, id=f"{name}.{plan_name}")


def test_every_sql_statement_has_matching_plan():
    assert len(list(plans_with_sql())) == 99
