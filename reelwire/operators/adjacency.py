"""Pre-partitioned edge tables for the repeated joins of iterative jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.frames import can_broadcast
from reelwire.operators.skew import HotKeys
from reelwire.scratch import materialize

CHECKPOINT_INTERVAL = 5


@contextmanager
def edges_by(edges: DataFrame, key: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a DataFrame with one value per ``key`` to the edges.

    Edges too large to broadcast are salted on hot keys, then partitioned, sorted and cached, so
    each join shuffles only the values. ``edges`` should be materialized so that lost cache blocks
    can be rebuilt from it.
    """
    if can_broadcast(edges):
        yield lambda values: values.join(F.broadcast(edges), key)
        return

    hot_keys = HotKeys.find(edges, [key])
    join_keys = hot_keys.salted_keys
    cached_edges = (
        hot_keys.scatter(edges)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda values: cached_edges.join(
            hot_keys.replicate(values).hint("merge"), join_keys
        )
    finally:
        cached_edges.unpersist()


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing the state periodically and after the last iteration."""
    for iteration in range(num_iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
        state = step(state)
    return materialize(state)
