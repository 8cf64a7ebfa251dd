"""Safe casts that return null instead of overflowing, clamping or truncating a value."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from lakesift.functions.numbers import parse_decimal, parse_integer

# Scalar type names used in schemas and mappings.
SCALAR_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "long": LongType(),
    "int": IntegerType(),
    "short": ShortType(),
    "boolean": BooleanType(),
}

NESTED_TYPES = (ArrayType, MapType, StructType)


def mapping_type_name(data_type: DataType) -> str:
    """Return the type name used in mappings: ``long`` and ``short`` rather than their SQL names, and plain ``array``."""
    return "int" if isinstance(data_type, IntegerType) else data_type.typeName()


def source_key(field: StructField) -> str:
    """Return a struct field's key in the source data. This is the field name unless the field had to be renamed."""
    return field.metadata.get("key", field.name)


def cast_from_text(text: str, target_type: DataType) -> str:
    """Parse a string as the scalar ``target_type``."""
    if isinstance(target_type, StringType):
        return text
    if isinstance(target_type, IntegralType):
        return parse_integer(text, target_type.simpleString())
    if isinstance(target_type, DoubleType):
        return parse_decimal(text)
    if isinstance(target_type, BooleanType):
        return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
    raise ValueError(f"text cannot be read as {target_type.simpleString()}")


def convert(value: str, source_type: DataType, target_type: DataType) -> str:
    """Convert a typed value to the scalar ``target_type``. Nested values are serialized as compact JSON."""
    sql_type = target_type.simpleString()
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return cast_from_text(value, target_type)
    if isinstance(target_type, StringType):
        if isinstance(source_type, NESTED_TYPES):
            return f"to_json({value}, map('ignoreNullFields', 'false'))"
        return f"CAST({value} AS string)"
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return f"IF({value} % 1 = 0 AND {value} < {2**63}, try_cast({value} AS {sql_type}), NULL)"
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return f"try_cast({value} AS {sql_type})"
    return f"CAST(NULL AS {sql_type})"
