"""Spark SQL expressions for parsing CSV downloads stored one per row.

Each download has its own header and is validated separately. Spark's CSV reader can't do this because it applies
a single schema to all of its input.
"""

BYTE_ORDER_MARK = "'\N{ZERO WIDTH NO-BREAK SPACE}'"
QUOTE = "'\"'"
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
CSV_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'


def strip_byte_order_mark(text: str) -> str:
    return f"if(startswith({text}, {BYTE_ORDER_MARK}), substr({text}, 2), {text})"


def split_lines(text: str) -> str:
    """Split text on LF or CRLF and drop empty lines. Null input yields an empty array."""
    return rf"array_remove(split(coalesce({text}, ''), '\r?\n'), '')"


def has_unclosed_quote(line: str) -> str:
    """Check whether a line has an odd number of double quotes, which can indicate truncation."""
    return f"(octet_length({line}) - octet_length(replace({line}, {QUOTE}))) % 2 = 1"


def split_quoted_fields(line: str) -> str:
    """Split a line on commas outside double quotes, preserving the quotes."""
    quote_aware_split = f"regexp_extract_all({line} || ',', r'{CSV_FIELD_PATTERN}', 1)"
    return f"if(contains({line}, {QUOTE}), {quote_aware_split}, split({line}, ','))"


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', {QUOTE}), {field})"""
