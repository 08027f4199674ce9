"""Running Python functions over batches of texts as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

# Values are handed to a function in runs of about this many characters or list
# entries, so that a batch of very long texts needs no more memory than one of short texts.
RUN_SIZE = 500_000


def runs(values: pa.Array, read: Callable[[pa.Scalar], Sized]) -> Iterator[list]:
    """The batch's values as ``read`` gives them, cut into lists where a run reaches RUN_SIZE."""
    run, size = [], 0
    for value in values:
        run.append(read(value))
        size += len(run[-1])
        if size >= RUN_SIZE:
            yield run
            run, size = [], 0
    if run or not len(values):
        yield run


def _batched(function: Callable[[list], pa.Array], returns: str, read: Callable[[pa.Scalar], Sized]):
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [function(run) for run in runs(batch, read)]
            yield parts[0] if len(parts) == 1 else pa.concat_arrays(parts)

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, returns)


def text_function(function: Callable[[list[str]], pa.Array], returns: str):
    """A column function from a function over lists of texts; null texts are handed over as empty."""
    return _batched(function, returns, lambda text: text.as_py() or "")


def array_function(function: Callable[[list[np.ndarray]], pa.Array], returns: str):
    """A column function from a function over lists of number arrays; null arrays are handed over as empty."""
    nothing = np.array([], np.int64)
    return _batched(function, returns, lambda a: a.values.to_numpy(zero_copy_only=False) if a.is_valid else nothing)
