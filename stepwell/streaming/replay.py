"""Splitting historical rows into waves (micro-batches) for replay in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwell.functions.dates import timestamp_ntz_literal

DEFAULT_WAVES = 3


class ReplayHistory:
    """Historical rows with timestamp column `clock`. `first` and `last` are its min and max, or None without rows."""

    def __init__(self, df: DataFrame, clock: str, waves: int = DEFAULT_WAVES) -> None:
        if waves < 1:
            raise ValueError("There must be at least one wave")
        self._rows, self._clock = df, clock
        quantiles = F.percentile_approx(
            clock, [index / waves for index in range(waves)], 100
        )
        self.first, self.last, wave_starts = df.agg(
            F.min(clock), F.max(clock), quantiles
        ).first()
        self._cuts = (wave_starts or [])[1:]

    def in_waves(self) -> DataFrame:
        """Add a zero-based `wave` column that buckets rows by time into roughly equal parts. Ties share a wave."""
        boundary_flags = (
            (F.col(self._clock) > timestamp_ntz_literal(boundary)).cast("int")
            for boundary in self._cuts
        )
        return self._rows.withColumn("wave", sum(boundary_flags, F.lit(0)))
