"""Fit additive models for a single penalty, or for a penalty grid in the same passes over the data.

Each key is fitted once, in order, on the residuals of the preceding keys::

    effect(value) = sum(rating - mu - earlier effects) / (rows with that value + penalty)

A penalty of 0 gives plain means; larger penalties shrink the effects of rare values toward zero. A
grid adds no extra passes or rows: each key value stores one residual sum per penalty.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import AtomicType

from halfstar.functions.numeric import double, finite_or_null, sum_or_zero
from halfstar.functions.sqltext import sql_array, sql_double
from halfstar.models.additive import AdditiveModel, Effect, key_name
from halfstar.models.grid_pass import compute_grid_sums
from halfstar.operators.features import count_and_total
from halfstar.operators.joins import (
    get_broadcast_threshold,
    is_broadcastable,
    lookup,
    lookup_counted,
)
from halfstar.operators.skew import (
    aggregate_wide,
    build_hot_key_predicate,
    compute_salt_counts,
)
from halfstar.sources.tables import ID_COLUMNS
from halfstar.workspace import materialize

Key = str | tuple[str, ...]

MOVIE_USER_KEYS = ("movie_id", "user_id")
GENRE_USER_KEYS = ("genres", "user_id")
MOVIE_CHAIN = (*MOVIE_USER_KEYS, "year_release", "year_eval")
GENRE_CHAIN = (*GENRE_USER_KEYS, "year_release", "year_eval")

# Used by reports and services that don't tune the penalty.
DEFAULT_PENALTY = 3.0

# With at least this many penalties, an aggregated row is significantly wider than an input row.
_MIN_WIDE_PENALTIES = 16
# Approximate size of one id in a materialized stage.
_BYTES_PER_ID = 16


@dataclass(frozen=True)
class Stage:
    """Aggregates for one key: row count ``n`` and ``residual`` sum, grouped by ``columns``.

    ``residual`` is an array with one element per penalty, except in the first stage. No shrinkage
    precedes that stage, so a single scalar covers all penalties and keeps its joins narrow.
    """

    columns: tuple[str, ...]
    table: DataFrame
    is_first: bool = False

    @property
    def name(self) -> str:
        return key_name(self.columns)

    def _renamed(self) -> DataFrame:
        return self.table.withColumnsRenamed(
            {"n": f"n_{self.name}", "residual": f"residual_{self.name}"}
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the columns required by :meth:`effect_sql` onto ``df``."""
        # Only the first stage's input has no upstream joins, so only it is cheap to scan twice.
        lookup_fn = lookup_counted if self.is_first else lookup
        return lookup_fn(df, self._renamed(), self.columns, count=f"n_{self.name}")

    def effect_sql(self, slot: int | str, penalty: float | str) -> str:
        """Return SQL for a joined row's effect: the residual at ``slot``, shrunk by ``penalty``.

        Each argument may be a number or a column name.
        """
        residual = f"`residual_{self.name}`" + ("" if self.is_first else f"[{slot}]")
        penalty = penalty if isinstance(penalty, str) else sql_double(penalty)
        return f"{residual} / (`n_{self.name}` + {penalty})"

    def effect(self, slot: int, penalty: float) -> Effect:
        """Return the table of effects per key value for the given ``slot`` and ``penalty``."""
        count = col(f"n_{self.name}").alias("n")
        effect = expr(self.effect_sql(slot, penalty)).alias("effect")
        return Effect(
            self.columns, self._renamed().select(*self.columns, count, effect)
        )


@dataclass(frozen=True)
class PenaltyPath:
    """A regularization path: the models for one key order under each of ``penalties``.

    If the fit ends with several non-id keys, its ``roll_up`` is kept for reuse by :meth:`without`.
    """

    mu: float | None
    n: int
    penalties: tuple[float, ...]
    stages: tuple[Stage, ...]
    roll_up: "_RollUp | None" = None

    def at(self, penalty: float) -> AdditiveModel:
        """Return the model for one of the penalties, without another pass over the data."""
        slot = self.penalties.index(penalty)
        effects = tuple(stage.effect(slot, penalty) for stage in self.stages)
        return AdditiveModel(self.mu, self.n, float(penalty), effects)

    def truncated(self, num_stages: int) -> "PenaltyPath":
        """Return the path limited to its first ``num_stages`` stages."""
        return replace(self, stages=self.stages[:num_stages], roll_up=None)

    def without(self, index: int, totals: DataFrame) -> "PenaltyPath":
        """Refit on the same ``totals`` without the stage at ``index``, which must not be 0."""
        path = self.truncated(index)
        later_keys = [stage.columns for stage in self.stages[index + 1 :]]
        if self.roll_up is None or index < self.roll_up.applied:
            return extend_path(path, totals, later_keys)
        return _fit_stages(path, totals, later_keys, self.roll_up)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join every stage's aggregates onto ``df``, as required by :meth:`prediction`."""
        for stage in self.stages:
            df = stage.attach(df)
        return df

    def _prediction(self, slot: int | str, penalty: float | str) -> Column:
        effects = (expr(stage.effect_sql(slot, penalty)) for stage in self.stages)
        return sum(effects, double(self.mu))

    def prediction(self, penalty: float) -> Column:
        """Return a joined row's prediction for one penalty, or null if any key value is unseen."""
        return self._prediction(self.penalties.index(penalty), penalty)

    def transform(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and penalty, with ``reg_param`` and ``prediction`` columns.

        Rows are exploded after the joins, so a downstream aggregation doesn't shuffle the copies.
        """
        exploded_df = explode_penalties(self.attach(df), self.penalties)
        return exploded_df.withColumn(
            "prediction", self._prediction("slot", "reg_param")
        )


def explode_penalties(df: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Repeat each row per penalty, adding the penalty as ``reg_param`` and its index as ``slot``."""
    grid = sql_array(map(sql_double, penalties))
    return df.select("*", posexplode(grid).alias("slot", "reg_param"))


def start_path(totals: DataFrame, key: Key, penalties: Sequence[float]) -> PenaltyPath:
    """Build a single-key path from a materialized table of ``n`` and rating ``total`` per value."""
    if not penalties or min(penalties) < 0:
        raise ValueError(
            f"Expected one or more penalties of at least 0, not {penalties}"
        )
    n, mu = totals.agg(sum_or_zero("n"), F.sum("total") / F.sum("n")).first()
    table = totals.select(*_key_columns(key), "n", _centred_residual(mu))
    return PenaltyPath(
        mu, n, tuple(penalties), (Stage(_key_columns(key), table, is_first=True),)
    )


@dataclass(frozen=True)
class _Unexplained:
    """Training ``cells`` (groups of ``n`` rows) and one residual SQL expression per penalty."""

    cells: DataFrame
    penalties: tuple[float, ...]
    residuals: list[str]
    # Columns referenced only by the residual expressions.
    inputs: tuple[str, ...] = ("total",)

    def _settled(self) -> "_Unexplained":
        """If there is only one residual, compute it and drop its inputs to reduce shuffle size."""
        if len(self.residuals) > 1:
            return self
        cells = self.cells.withColumn("residual", expr(self.residuals[0])).drop(
            *self.inputs
        )
        return replace(self, cells=cells, residuals=["residual"], inputs=())

    def minus(self, stage: Stage) -> "_Unexplained":
        """Subtract the effects of ``stage`` from the residuals."""
        current = self._settled()
        residuals = [
            f"{current.residuals[slot]} - n * {stage.effect_sql(slot, penalty)}"
            for slot, penalty in enumerate(self.penalties)
        ]
        inputs = (*current.inputs, f"n_{stage.name}", f"residual_{stage.name}")
        return replace(
            self, cells=stage.attach(current.cells), residuals=residuals, inputs=inputs
        )

    def _sums(self, columns: Sequence[str]) -> DataFrame:
        sums = sql_array(f"sum({residual})" for residual in self.residuals).alias(
            "residual"
        )
        return self.cells.groupBy(*columns).agg(F.sum("n").alias("n"), sums)

    def _wide_sums(
        self, columns: Sequence[str], is_hot_key: Column | None
    ) -> DataFrame:
        def aggregate(cells: DataFrame) -> DataFrame:
            return replace(self, cells=cells)._sums(columns)

        return aggregate_wide(self.cells, columns, is_hot_key, aggregate)

    def _of_sums(self, sums: DataFrame) -> "_Unexplained":
        residual_exprs = [f"residual[{slot}]" for slot in range(len(self.penalties))]
        return replace(self, cells=sums, residuals=residual_exprs)

    def is_wide(self, columns: Sequence[str]) -> bool:
        """Return whether the cells are cheaper to shuffle than their partial aggregates."""
        return len(self.penalties) >= _MIN_WIDE_PENALTIES and _has_id_column(columns)

    def sum_by(self, columns: Sequence[str], train: DataFrame) -> DataFrame:
        """Materialize the sums grouped by ``columns``, using ``train`` to detect hot keys."""
        if self.is_wide(columns):
            return materialize(
                self._wide_sums(columns, build_hot_key_predicate(train, columns))
            )
        return materialize(self._sums(columns))

    def rolled_up(self, columns: Sequence[str]) -> "_Unexplained":
        return self._of_sums(materialize(self._sums(columns)))

    def suits_one_pass(
        self, columns: Sequence[str], later_columns: Sequence[str], n: int
    ) -> bool:
        """Return whether ``columns`` is one costly-to-join id followed only by atomic non-id columns.

        The join is costly if the sums are wide, or if ``n`` rows may have too many ids to broadcast.
        """
        may_be_large = n * _BYTES_PER_ID > get_broadcast_threshold(
            self.cells.sparkSession
        )
        all_atomic = all(
            isinstance(self.cells.schema[name].dataType, AtomicType)
            for name in later_columns
        )
        is_last_id = (
            len(columns) == 1
            and bool(later_columns)
            and not _has_id_column(later_columns)
        )
        return (self.is_wide(columns) or may_be_large) and is_last_id and all_atomic

    def fit_and_roll_up(
        self, first_stage: Stage, key: str, later_columns: Sequence[str]
    ) -> tuple[Stage, "_Unexplained"]:
        """Fit the id ``key`` after ``first_stage`` and roll up the residuals by ``later_columns``.

        The cells are scanned and shuffled once, and no per-cell data is materialized.
        """
        if len(self.penalties) == 1:
            # Subtract the first effect before the shuffle, so none of it remains to subtract after.
            cells = self.minus(first_stage)._settled().cells
            first_stage_stats = lit(1), when(col("residual").isNotNull(), 0.0)
        else:
            cells = first_stage.attach(self.cells)
            first_stage_stats = col(f"n_{first_stage.name}"), col(
                f"residual_{first_stage.name}"
            )
        salt_counts = compute_salt_counts(self.cells, [key])
        sums = compute_grid_sums(
            cells, first_stage_stats, key, later_columns, self.penalties, salt_counts
        )
        if sums.open.isEmpty():
            return Stage((key,), sums.fitted), self._of_sums(sums.left)
        open_residuals = self._of_sums(sums.open)
        open_stage = Stage((key,), materialize(open_residuals._sums([key])))
        residual_df = sums.left.unionByName(
            open_residuals.minus(open_stage).rolled_up(later_columns).cells
        )
        return Stage((key,), sums.fitted.unionByName(open_stage.table)), self._of_sums(
            residual_df
        )


@dataclass(frozen=True)
class _RollUp:
    """The residuals (``left``) after the first ``applied`` stages, grouped by the remaining keys."""

    applied: int
    left: _Unexplained


def extend_path(
    path: PenaltyPath, totals: DataFrame, keys: Sequence[Key]
) -> PenaltyPath:
    """Fit additional keys on the residuals of ``path``.

    ``totals`` is the training data as ``n`` and rating ``total``, per row or at any finer grain than
    the keys. Once only non-id keys remain, the data is rolled up to their few distinct combinations,
    and they are all fitted without another pass over the data.
    """
    chain = [*(stage.columns for stage in path.stages), *map(_key_columns, keys)]
    if len(path.penalties) == 1 and _is_nested_id_chain(chain):
        return reduce(
            lambda acc, key: _fit_nested_stage(acc, totals, _key_columns(key)),
            keys,
            path,
        )
    return _fit_stages(path, totals, keys)


def _is_nested_id_chain(chain: Sequence[Sequence[str]]) -> bool:
    """Check for three or more id keys, each a strict superset of the key two positions earlier."""
    is_nested = [
        set(coarse) < set(fine) for coarse, fine in zip(chain, chain[2:], strict=False)
    ]
    return bool(is_nested) and all(is_nested) and all(map(_has_id_column, chain))


def _fit_nested_stage(
    path: PenaltyPath, totals: DataFrame, columns: tuple[str, ...]
) -> PenaltyPath:
    """Fit the next key of a nested chain (see :func:`_is_nested_id_chain`) with one row-level join.

    The effects of its parent (coarser) keys are constant within each group, so they are subtracted
    after aggregation. The other effects are summed per value of the last fitted key and joined to
    the rows as a single column.
    """
    (penalty,) = path.penalties
    last_stage, *coarser_stages = path.stages[::-2]
    parent_stages = path.stages[-2::-2]

    def sum_effects(stages: Sequence[Stage]) -> Column:
        return sum((expr(stage.effect_sql(0, penalty)) for stage in stages), lit(0.0))

    effects_df = replace(path, stages=tuple(coarser_stages)).attach(
        last_stage._renamed()
    )
    count_col = f"n_{last_stage.name}"
    effect = sum_effects([last_stage, *coarser_stages]).alias("_effect")
    effects_df = effects_df.select(*last_stage.columns, count_col, effect)
    cells = lookup_counted(
        totals,
        materialize(effects_df) if coarser_stages else effects_df,
        last_stage.columns,
        count_col,
    )
    residual_sum = F.sum(_centred_residual(path.mu) - col("n") * col("_effect")).alias(
        "residual"
    )
    # Rows with a null id count toward n but have no residual.
    matched_count = F.sum(when(col("_effect").isNotNull(), col("n"))).alias("_known")
    sums = cells.groupBy(*columns).agg(
        F.sum("n").alias("n"), matched_count, residual_sum
    )
    for stage in parent_stages:
        sums = lookup(sums, stage._renamed(), stage.columns, count=f"n_{stage.name}")
    residual = array(
        col("residual") - col("_known") * sum_effects(parent_stages)
    ).alias("residual")
    stage = Stage(columns, materialize(sums.select(*columns, "n", residual)))
    return replace(path, stages=(*path.stages, stage))


def _fit_stages(
    path: PenaltyPath,
    totals: DataFrame,
    keys: Sequence[Key],
    roll_up: _RollUp | None = None,
) -> PenaltyPath:
    centred_df = totals.withColumn("residual", _centred_residual(path.mu))
    residuals = _Unexplained(
        centred_df, path.penalties, ["residual"] * len(path.penalties)
    )
    stages, pending_stages = list(path.stages), path.stages
    if roll_up:
        residuals, pending_stages = roll_up.left, path.stages[roll_up.applied :]
    for index, key in enumerate(keys):
        columns = _key_columns(key)
        later_columns = _all_key_columns(keys[index + 1 :])
        if len(stages) == 1 and residuals.suits_one_pass(
            columns, later_columns, path.n
        ):
            stage, residuals = residuals.fit_and_roll_up(
                *stages, *columns, later_columns
            )
            stages.append(stage)
            pending_stages, roll_up = [], _RollUp(len(stages), residuals)
            continue
        residuals = reduce(_Unexplained.minus, pending_stages, residuals)
        if later_columns and not roll_up:
            remaining_columns = _all_key_columns(keys[index:])
            if not _has_id_column(remaining_columns):
                residuals = residuals.rolled_up(remaining_columns)
                roll_up = _RollUp(len(stages), residuals)
            elif not all(is_broadcastable(stage.table) for stage in pending_stages):
                # The lookup was a shuffle join; materialize it so later keys don't recompute it.
                residuals = replace(residuals, cells=materialize(residuals.cells))
        stages.append(Stage(columns, residuals.sum_by(columns, totals)))
        pending_stages = stages[-1:]
    return replace(path, stages=tuple(stages), roll_up=roll_up)


def to_row_totals(train: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Convert training rows to the ``totals`` schema expected by :func:`extend_path`."""
    return train.select(
        *_all_key_columns(keys), lit(1).alias("n"), col("rating").alias("total")
    )


def fit_path(
    train: DataFrame, keys: Sequence[Key], penalties: Sequence[float]
) -> PenaltyPath:
    """Fit ``keys`` in order for every penalty. A key is a column or a tuple of columns.

    Non-finite ratings fail the fit; drop them first with
    :func:`~halfstar.operators.features.filter_finite_ratings`.
    """
    first_key, *later_keys = keys
    invalid_rating_error = raise_error("A training row has no finite rating")
    validated_df = train.withColumn(
        "rating", coalesce(finite_or_null("rating"), invalid_rating_error)
    )
    totals = materialize(
        validated_df.groupBy(*_key_columns(first_key)).agg(*count_and_total())
    )
    return extend_path(
        start_path(totals, first_key, penalties), to_row_totals(train, keys), later_keys
    )


def fit(train: DataFrame, keys: Sequence[Key], penalty: float = 0.0) -> AdditiveModel:
    """Fit ``keys`` in order with a single penalty."""
    return fit_path(train, keys, [penalty]).at(penalty)


def fit_baseline(train: DataFrame) -> AdditiveModel:
    """Fit the regularized movie and user model that reports and richer models build on."""
    return fit(train, MOVIE_USER_KEYS, DEFAULT_PENALTY)


def _key_columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)


def _all_key_columns(keys: Sequence[Key]) -> list[str]:
    return sorted({column for key in keys for column in _key_columns(key)})


def _has_id_column(columns: Sequence[str]) -> bool:
    return not set(columns).isdisjoint(ID_COLUMNS)


def _centred_residual(mu: float | None) -> Column:
    return (col("total") - col("n") * double(mu)).alias("residual")
