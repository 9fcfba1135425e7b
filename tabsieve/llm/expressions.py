"""Expression helpers for operators implemented in pure Spark SQL."""


def let(name: str, value: str, body: str) -> str:
    """Return a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``.

    A projected column is not enough: Catalyst may inline it into a lambda, where it is re-evaluated per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def matched_length(text: str, pattern: str) -> str:
    """Return a SQL expression that counts the code points covered by all matches of a regular expression."""
    return f"(length({text}) - length(regexp_replace({text}, r'{pattern}', '')))"
