"""Helpers for struct columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline_outer


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression, such as a parsed line, into one column per field.

    With `select("struct.*")`, the optimizer inlines the parse into every downstream filter that
    references a field. Filters cannot be pushed through a generator, so this parses each row once.
    """
    return inline_outer(array(struct))
