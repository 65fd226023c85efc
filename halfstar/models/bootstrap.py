"""Bootstrap confidence intervals, where each resample draws ``n`` rows with replacement.

Rows are hash-partitioned into blocks. Each resample first draws its per-block sample sizes from a
multinomial, and each block is then sampled locally. This is equivalent to sampling from all rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile, pmod, sqrt, xxhash64

from halfstar.functions.metrics import squared_error
from halfstar.functions.numeric import double
from halfstar.workspace import materialize

DEFAULT_RESAMPLES = 500
ROWS_PER_BLOCK = 1_000_000


def compute_bootstrap_means(
    values: DataFrame,
    num_resamples: int = DEFAULT_RESAMPLES,
    seed: int = 0,
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return ``n`` and ``mean`` per ``resample`` of a materialized table of ``id`` and ``value``.

    Sampling is deterministic given the ids and the seed. One count per block is collected to the
    driver.
    """
    num_blocks = values.count() // block_rows + 1
    partitioned = values.withColumn("block", pmod(xxhash64("id"), lit(num_blocks)))
    block_counts = partitioned.groupBy("block").count().toArrow().sort_by("block")
    block_ids, sizes = (column.to_numpy() for column in block_counts.columns)

    def allocate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for resample in (i for batch in batches for i in batch["id"].to_pylist()):
            rng = np.random.default_rng([seed, 0, resample])
            n = rng.multinomial(sizes.sum(), sizes / sizes.sum())
            yield pa.record_batch(
                {"block": block_ids, "resample": np.full(len(n), resample), "n": n}
            )

    def sample_block(rows: pa.Table, allocation: pa.Table) -> pa.Table:
        block_values, allocation = np.sort(
            rows["value"].to_numpy()
        ), allocation.sort_by("resample")
        rng = np.random.default_rng([seed, 1, rows["block"][0].as_py()])
        totals = [
            rng.choice(block_values, n).sum() for n in allocation["n"].to_pylist()
        ]
        return allocation.select(["resample", "n"]).append_column("total", [totals])

    resample_ids = values.sparkSession.range(num_resamples if len(sizes) else 0)
    allocations = resample_ids.mapInArrow(
        allocate_samples, "block BIGINT, resample BIGINT, n BIGINT"
    )
    return (
        partitioned.groupBy("block")
        .cogroup(allocations.groupBy("block"))
        .applyInArrow(sample_block, "resample BIGINT, n BIGINT, total DOUBLE")
        .groupBy("resample")
        .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
    )


def compute_rmse_interval(
    scored: DataFrame,
    id_col: str,
    num_resamples: int = DEFAULT_RESAMPLES,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row with ``n``, ``rmse`` and its confidence bounds ``rmse_low``, ``rmse_high``."""
    squared_errors = materialize(
        scored.select(col(id_col).alias("id"), squared_error().alias("value"))
    )
    n, observed_rmse = squared_errors.agg(count("*"), sqrt(avg("value"))).first()
    return compute_bootstrap_means(squared_errors, num_resamples).agg(
        lit(n).cast("bigint").alias("n"),
        double(observed_rmse).alias("rmse"),
        percentile(sqrt("mean"), (1 - confidence) / 2).alias("rmse_low"),
        percentile(sqrt("mean"), (1 + confidence) / 2).alias("rmse_high"),
    )
