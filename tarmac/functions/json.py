"""Typed access to JSON request bodies parsed once into a VARIANT column.

Bodies are parsed with try_parse_json, so a malformed body becomes null rather
than failing the job. The helpers read one member at a path and tell apart an
absent member, a JSON null, and values of the wrong JSON type.

Each helper is written as SQL text and turned into a Column once, which keeps
plan building cheap for request validation with dozens of rules. The `sql_*`
builders return the text, for use inside SQL lambdas such as forall().
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.text import trim_all

NUMERIC_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"


def _name(v: Column | str) -> str:
    """SQL name of a plain column (or lambda variable when given as text)."""
    return v if isinstance(v, str) else v._jc.toString()


def _q(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_trim(x: str) -> str:
    """Trim white space of any kind from a SQL expression."""
    return f"regexp_replace({x}, '(?U)^\\\\s+|\\\\s+$', '')"


def sql_get(v: str, path: str, typ: str) -> str:
    return f"try_variant_get({v}, {_q(path)}, '{typ}')"


def sql_type(v: str, path: str) -> str:
    return f"schema_of_variant({sql_get(v, path, 'variant')})"


def sql_present(v: str, path: str) -> str:
    return f"coalesce({sql_type(v, path)} <> 'VOID', false)"


def sql_is_string(v: str, path: str) -> str:
    return f"coalesce({sql_type(v, path)} = 'STRING', false)"


def sql_is_number(v: str, path: str) -> str:
    t = sql_type(v, path)
    return f"coalesce({t} IN {NUMERIC_TYPES} OR {t} LIKE 'DECIMAL%', false)"


def sql_string(v: str, path: str) -> str:
    return f"CASE WHEN {sql_is_string(v, path)} THEN {sql_get(v, path, 'string')} END"


def sql_number(v: str, path: str) -> str:
    from_str = f"try_cast({sql_trim(sql_string(v, path))} AS decimal(38,10))"
    return (f"CASE WHEN {sql_is_number(v, path)} THEN {sql_get(v, path, 'decimal(38,10)')} "
            f"WHEN {sql_is_string(v, path)} THEN {from_str} END")


def sql_whole_number(v: str, path: str) -> str:
    n = sql_number(v, path)
    return f"CASE WHEN {n} = floor({n}) THEN cast({n} AS bigint) END"


def parse(body: Column | str) -> Column:
    """Parse JSON text into a VARIANT; null when the text does not parse."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def is_object(body: Column | str) -> Column:
    """True when the text parses as a JSON object."""
    b = F.col(body) if isinstance(body, str) else body
    return parse(b).isNotNull() & trim_all(b).startswith("{")


def member(v: Column | str, path: str) -> Column:
    return F.expr(sql_get(_name(v), path, "variant"))


def jtype(v: Column | str, path: str) -> Column:
    """JSON type name of the member at path: BIGINT, DECIMAL(p,s), STRING, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID for a JSON null; null when absent."""
    return F.expr(sql_type(_name(v), path))


def present(v: Column | str, path: str) -> Column:
    """Member exists and is not a JSON null."""
    return F.expr(sql_present(_name(v), path))


def is_string(v: Column | str, path: str) -> Column:
    return F.expr(sql_is_string(_name(v), path))


def is_number(v: Column | str, path: str) -> Column:
    return F.expr(sql_is_number(_name(v), path))


def is_bool(v: Column | str, path: str) -> Column:
    return F.expr(f"coalesce({sql_type(_name(v), path)} = 'BOOLEAN', false)")


def is_array(v: Column | str, path: str) -> Column:
    return F.expr(f"coalesce({sql_type(_name(v), path)} LIKE 'ARRAY%', false)")


def string(v: Column | str, path: str) -> Column:
    """The member as text when it is a JSON string, else null."""
    return F.expr(sql_string(_name(v), path))


def text(v: Column | str, path: str) -> Column:
    """The member as text whatever its scalar type (numbers as written)."""
    return F.expr(sql_get(_name(v), path, "string"))


def number(v: Column | str, path: str) -> Column:
    """Numeric value of a member given as a JSON number or a numeric string."""
    return F.expr(sql_number(_name(v), path))


def whole_number(v: Column | str, path: str) -> Column:
    """Integral value of a member given as a number or numeric string, else null."""
    return F.expr(sql_whole_number(_name(v), path))


def boolean(v: Column | str, path: str) -> Column:
    n = _name(v)
    return F.expr(f"CASE WHEN coalesce({sql_type(n, path)} = 'BOOLEAN', false) "
                  f"THEN {sql_get(n, path, 'boolean')} END")
