"""The CSV grammar as Java regexes. Possessive quantifiers keep matching linear and avoid stack overflows.

A quote starts a quoted field only if it is the field's first character and is closed before the end of the file. Any
other quote is treated as a literal. Fields and records have no length limit.
"""

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'

FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+[^,\r\n]*+(?:\r(?!\n|\z)[^,\r\n]*+)*+'
# Matches a record, excluding its line terminator. Empty lines are not records.
RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
# Matches a line that starts a record and ends inside a quoted field.
OPEN_QUOTE_LINE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
# Matches a line that would close an open quoted field.
CLOSING_QUOTE_LINE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"'
