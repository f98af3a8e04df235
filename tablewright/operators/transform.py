"""Declared transformations: functions whose parameters are bound to tables.

``Input`` and ``Output`` are immutable handles naming a catalog table. A
``@transformation(**bindings)`` function receives them (or plain values) by
parameter name and does its own reads and writes, so each write is one
Catalyst plan. Values given at call time win over bindings, and bindings win
over parameter defaults; a parameter left without a value raises KeyError.
"""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.names import check_identifier
from tablewright.operators.writer import SaveResult, save
from tablewright.sources.reader import Predicate, read_table


def _session(spark: SparkSession | None) -> SparkSession:
    if spark is not None:
        return spark
    active = SparkSession.getActiveSession()
    if active is None:
        raise RuntimeError("no active SparkSession; pass spark= explicitly")
    return active


@dataclass(frozen=True)
class Input:
    """A table to read."""

    database: str
    table: str

    def __post_init__(self) -> None:
        check_identifier(self.database, "database")
        check_identifier(self.table, "table")

    def read(
        self,
        predicate: Predicate | None = None,
        options: dict[str, Any] | None = None,
        spark: SparkSession | None = None,
    ) -> DataFrame:
        return read_table(_session(spark), self.database, self.table, predicate, options)

    get_df = read


@dataclass(frozen=True)
class Output:
    """A table to write; ``as_input`` hands it to a later stage."""

    database: str
    table: str

    def __post_init__(self) -> None:
        check_identifier(self.database, "database")
        check_identifier(self.table, "table")

    def write(
        self,
        df: DataFrame,
        partition_col: str | Sequence[str] | None = None,
        options: Mapping[str, Any] | None = None,
        *,
        mode: str | None = None,
        format: str | None = None,
        partition_cols: str | Sequence[str] | None = None,
        num_files: int | None = None,
        bound_files: bool | None = None,
        narrow: bool = False,
        rebalance: bool = False,
        staged: bool = False,
    ) -> SaveResult:
        """Save ``df`` to this table (see :func:`tablewright.save`).

        ``partition_col`` and ``options`` (keys ``write_mode``, ``write_format``
        and ``num_files``) are accepted as an alternative spelling of the
        keyword settings; explicit keywords win. The options are not modified.
        """
        options = options or {}
        unknown = set(options) - {"write_mode", "write_format", "num_files"}
        if unknown:
            raise ValueError(f"unknown write options: {', '.join(sorted(unknown))}")
        return save(
            df,
            self.database,
            self.table,
            mode=mode if mode is not None else options.get("write_mode", "overwrite"),
            format=format if format is not None else options.get("write_format", "parquet"),
            partition_cols=partition_cols if partition_cols is not None else partition_col,
            num_files=num_files if num_files is not None else options.get("num_files"),
            bound_files=bound_files,
            narrow=narrow,
            rebalance=rebalance,
            staged=staged,
        )

    def as_input(self) -> Input:
        return Input(self.database, self.table)


def transformation(**bindings: Any) -> Callable[[Callable[..., Any]], Callable[..., Any]]:
    """Bind Inputs, Outputs or values to a function's parameters by name."""

    def decorate(fn: Callable[..., Any]) -> Callable[..., Any]:
        signature = inspect.signature(fn)

        @functools.wraps(fn)
        def run(*args: Any, **kwargs: Any) -> Any:
            bound = signature.bind_partial(*args, **kwargs)
            for name, param in signature.parameters.items():
                if name in bound.arguments or param.kind in (param.VAR_POSITIONAL, param.VAR_KEYWORD):
                    continue
                if name in bindings:
                    bound.arguments[name] = bindings[name]
                elif param.default is param.empty:
                    raise KeyError(name)
            bound.apply_defaults()
            return fn(*bound.args, **bound.kwargs)

        run.bindings = dict(bindings)
        run.inputs = {k: v for k, v in bindings.items() if isinstance(v, Input)}
        run.outputs = {k: v for k, v in bindings.items() if isinstance(v, Output)}
        return run

    return decorate
