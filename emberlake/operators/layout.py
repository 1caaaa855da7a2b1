"""Integer-range partitioning of the fact by acquisition year.

A row with start <= year < end goes to the partition start + floor((year - start) /
step) x step, named by that start year; any other year goes to 'overflow' and a NULL
year to 'null'.  The layout only places rows; it never drops one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERFLOW = "overflow"
NULL_PARTITION = "null"
PARTITION_COLUMN = "acq_year_range"


@dataclass(frozen=True)
class YearRanges:
    start: int = 2000
    end: int = 2023
    step: int = 1

    def partition_of(self, year: Column | str) -> Column:
        """Partition id of each year, as text."""
        y = F.col(year) if isinstance(year, str) else year
        in_range = (y >= self.start) & (y < self.end)
        bucket = F.lit(self.start) + F.floor((y - self.start) / self.step) * self.step
        return (
            F.when(y.isNull(), F.lit(NULL_PARTITION))
            .when(in_range, bucket.cast("bigint").cast("string"))
            .otherwise(F.lit(OVERFLOW))
        )

    def partitions_for(self, years: Sequence[int]) -> list[str]:
        """Partition ids holding the given years, for partition pruning."""
        ids = set()
        for y in years:
            if y is None:
                ids.add(NULL_PARTITION)
            elif self.start <= y < self.end:
                ids.add(str(self.start + ((y - self.start) // self.step) * self.step))
            else:
                ids.add(OVERFLOW)
        return sorted(ids)


DEFAULT_YEAR_RANGES = YearRanges()
