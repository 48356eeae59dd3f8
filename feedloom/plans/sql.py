"""DuckDB SQL builders shared by the plans' ``*_SQL`` constants."""

SPACE = r"\t-\r\x85\p{Z}"


def strip_whitespace(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def pieces(text: str) -> str:
    """Build an expression that splits ``text`` into tokens on Unicode whitespace."""
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def neighbours(tokens: str, n: int | str = 2) -> str:
    """Build an expression that generates space-joined n-grams from a token list."""
    return f"[array_to_string({tokens}[i:i + {n} - 1], ' ') FOR i IN range(1, len({tokens}) - {n} + 2)]"


def matches_term(text: str) -> str:
    """Build a predicate that checks whether ``text`` matches the keyword in the ``term`` column."""
    padded_template = "' ' || lower(translate({}, '#@', '')) || ' '"
    return f"contains({padded_template.format(text)}, {padded_template.format('term')})"


def matches_list(text: str, *list_names: str) -> str:
    """Build a predicate that checks whether ``text`` matches any keyword in the named lists."""
    return f"EXISTS (FROM term_lists WHERE list_name IN {list(list_names)} AND {matches_term(text)})"


def json_objects(table: str) -> str:
    """Build a subquery that adds a ``body`` column: the message payload if it is a JSON object, otherwise null."""
    body = "CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{]') THEN payload END"
    return f"(SELECT *, {body} AS body FROM {table})"


def top(query: str, order_by: str, k: int) -> str:
    """Build SQL that selects the top ``k`` rows of ``query``, with the rank in a leading ``position`` column."""
    return f"SELECT row_number() OVER (ORDER BY {order_by})::INT AS position, * FROM ({query}) QUALIFY position <= {k}"
