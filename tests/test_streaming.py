"""Order streams: files in any order, late headers and corrections give what one load of all rows gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside import tables as T
from kerbside.plans import queries as Q
from kerbside.sources.catalog import checkpointed


@pytest.fixture(scope="module")
def arrivals(spark, tiny, tmp_path_factory):
    """Both order tables as three files each; lines arrive against the order of their headers."""
    folder = tmp_path_factory.mktemp("arrivals")
    frames = Q.raw(spark, tiny)
    for table, newest_first in (("order_header", False), ("order_detail", True)):
        part = F.pmod(F.xxhash64(*frames[table].columns), F.lit(3))
        for i in range(3):
            rows = frames[table].where(part == (2 - i if newest_first else i))
            rows.coalesce(1).write.mode("append").parquet(str(folder / table))
    return {t: str(folder / t) for t in ("order_header", "order_detail")}


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_a_checkpointed_batch_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(x):
        computed.add(1)
        return x

    assert checkpointed(spark.range(20).select(counted("id").alias("x"))).count() == 20
    assert computed.value == 20
