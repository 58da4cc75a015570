"""Apply Arrow kernels to text columns."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from studytide.llm.kernels.arrays import iter_chunks


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``kernel`` to the ``text`` column as an Arrow UDF, in chunks of about half a megabyte."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in iter_chunks(texts)])

    # Mark the UDF nondeterministic so the optimiser does not inline it into downstream filters and run it twice.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(text)
