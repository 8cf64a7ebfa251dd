"""Quoting and naming helpers for composing Spark SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, StructType


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literals(texts) -> str:
    """Return comma-separated string literals for use in ``array(...)`` and ``IN (...)``."""
    return ", ".join(literal(text) for text in texts)


def identifier(name: str) -> str:
    """Quote a column or table name so that dots and spaces are treated as part of the name.

    Spark expands ``${...}`` anywhere in SQL text, even inside quotes, so such a name is passed as a literal.
    """
    quoted = "`" + name.replace("`", "``") + "`"
    return f"IDENTIFIER({literal(quoted)})" if "${" in name else quoted


def field_ref(path: Sequence[str]) -> str:
    """Return a SQL reference to a column or nested field."""
    return identifier(path[0]) + "".join(f"[{literal(name)}]" for name in path[1:])


def columns_ddl(schema: StructType) -> str:
    """Return the column definitions for ``CREATE TABLE``, escaping names since they may come from data."""

    def type_to_ddl(data_type: DataType) -> str:
        if isinstance(data_type, ArrayType):
            return f"array<{type_to_ddl(data_type.elementType)}>"
        return (
            f"struct<{columns_ddl(data_type)} >"
            if isinstance(data_type, StructType)
            else data_type.simpleString()
        )

    return ", ".join(
        f"{identifier(field.name)} {type_to_ddl(field.dataType)}" for field in schema
    )


def matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(pattern)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def names_where(conditions: dict[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving their order."""
    flags = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({flags}))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``agg``, ``groupBy``, ``select`` or ``observe``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def with_computed(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    The optimizer inlines a plain projected expression into every filter and lambda that uses it. For an expensive
    expression such as a full-line parse, that multiplies the cost of the job; a one-row generator prevents it.
    """
    struct_fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return frame.selectExpr("*", f"inline(array(named_struct({struct_fields})))")
