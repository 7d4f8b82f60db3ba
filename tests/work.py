"""Collect Spark stage metrics for a block of test code."""


class StageMetrics:
    """Context manager that collects ``shuffled_rows`` and per-stage write metrics on exit."""

    def __init__(self, spark):
        self._context = spark.sparkContext._jsc.sc()
        self._no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def __enter__(self):
        self._before = next((stage.stageId() for stage in self._newest_first()), -1)
        return self

    def __exit__(self, *_):
        self.shuffled_rows, self._writes = 0, []
        for stage in self._newest_first():
            if stage.stageId() <= self._before:
                break
            self.shuffled_rows += stage.shuffleWriteRecords()
            self._writes.append((stage.outputRecords(), stage.peakExecutionMemory()))

    def memory_of_writes(self, min_rows):
        """Return the peak execution (sort) memory of stages writing at least ``min_rows`` rows."""
        return max(
            peak_memory
            for row_count, peak_memory in self._writes
            if row_count >= min_rows
        )

    def _newest_first(self):
        self._context.listenerBus().waitUntilEmpty()
        status_store = self._context.statusStore()
        stages = status_store.stageList(
            [], False, False, self._no_quantiles, []
        ).iterator()
        while stages.hasNext():
            yield stages.next()
