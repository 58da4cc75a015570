"""String expressions for recoding values, parsing numbers, building slugs and serializing JSON."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from studytide.functions.numeric import as_column


def recode(code: Column | str, mapping: Mapping, default: object = None) -> Column:
    """Look up ``code`` in ``mapping``, returning ``default`` for unknown or null codes."""
    code = as_column(code)
    (first_key, first_value), *remaining_items = mapping.items()
    result = F.when(code == first_key, first_value)
    for key, value in remaining_items:
        result = result.when(code == key, value)
    return result.otherwise(default)


def parse_number(text: Column | str) -> Column:
    """Parse a number with an optional sign, decimal point and surrounding spaces. Other input returns null."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A *[+-]?(\d+\.?\d*|\.\d+) *\z"), text.try_cast("double")
    )


def slugify(name: Column | str) -> Column:
    """Replace spaces and accents in a French name for use as a metric or file name, e.g. ``Tres_engage``."""
    return F.translate(name, " éèÀ", "_eeA")


def json_snapshot(columns: Sequence[str]) -> Column:
    """Serialize the given columns to a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
