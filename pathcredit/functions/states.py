"""Parse paths such as ``Start > Email > Conversion`` into Markov chain states and transitions.

The helpers return SQL strings so that DataFrame jobs and SQL users share the same expressions.
"""

from pyspark.sql import SparkSession

# Reserved states: the initial state of every journey and the two terminal states.
START = "Start"
CONVERSION = "Conversion"
NON_CONVERSION = "Null"
RESERVED_STATES = (START, CONVERSION, NON_CONVERSION)
TERMINAL_STATES = (CONVERSION, NON_CONVERSION)

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_STATE_TRIM_PATTERN = rf"(?<![^>]){WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++(?![^>])"


def is_one_of(text: str, *words: str) -> str:
    """Build a SQL predicate: ``text``, trimmed of Unicode whitespace, matches one of ``words``."""
    return rf"{text} RLIKE r'^{WHITESPACE_PATTERN}*+({'|'.join(words)}){WHITESPACE_PATTERN}*+\z'"


def terminal_state(converted: str) -> str:
    """Build SQL for a journey's terminal state."""
    return f"IF({converted}, '{CONVERSION}', '{NON_CONVERSION}')"


def path_states(path: str) -> str:
    """Build SQL that splits a path on ``>`` into an array of whitespace-trimmed states."""
    return f"split(regexp_replace({path}, r'{_STATE_TRIM_PATTERN}', ''), '>')"


def path_transitions(path: str, transition_expr: str) -> str:
    """Build SQL for an array with one element per pair of adjacent states.

    ``transition_expr`` computes each element from ``origin`` and ``target``.
    """
    origins = "slice(states, 1, size(states) - 1)"
    targets = "slice(states, 2, size(states) - 1)"
    transitions = (
        f"zip_with({origins}, {targets}, (origin, target) -> {transition_expr})"
    )
    return f"transform(array({path_states(path)}), states -> {transitions})[0]"


def transition_array(path: str) -> str:
    """Build SQL for an array of a path's transitions, formatted as ``origin > target``."""
    return path_transitions(path, "concat(origin, ' > ', target)")


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``transition_array(path)`` as a temporary SQL function.

    Spark does not allow a SQL function directly inside ``explode``, so select it first.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION transition_array(path STRING) "
        f"RETURNS ARRAY<STRING> RETURN {transition_array('path')}"
    )
