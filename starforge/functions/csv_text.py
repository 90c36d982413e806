"""Split a column of CSV text into lines and cells.

``from_csv`` requires one schema for all rows and a single line per row. Use these two functions
instead for files with differing headers and for multiline cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# A quote opens a quoted cell only at the cell's start. A lone carriage return is literal text.
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"


def split_lines(text: Column) -> Column:
    """Split CSV text into lines, skipping empty ones and preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 1)


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.transform(cells, _unquote)


def _unquote(cell: Column) -> Column:
    content = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"') & cell.endswith('"'),
        F.replace(content, F.lit('""'), F.lit('"')),
    ).otherwise(cell)
