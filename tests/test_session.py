"""Test running Spark actions concurrently."""

from functools import partial
from threading import Barrier

from tillhouse.session import run_concurrently


def test_concurrent_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_owner(name: str) -> tuple[str, str]:
        inherited_owner = sc.getLocalProperty("owner")
        barrier.wait()
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited_owner, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    results = run_concurrently(
        spark, partial(set_owner, "one"), partial(set_owner, "other")
    )
    sc.setLocalProperty("owner", None)
    assert results == [("caller", "one"), ("caller", "other")]
