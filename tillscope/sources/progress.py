"""Step-level progress tracking, so an interrupted run can resume after its last completed step."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillscope.sources.storage import (
    commit_json,
    last_matching_name,
    list_matching_names,
    read_json,
    write_table,
)


class ResumableRun:
    """A run that records each completed step under ``output/_progress``.

    An unfinished run with the same ``settings`` is resumed. After ``finish``, or if the settings
    change, the next run starts from scratch, so stale results are never reused.
    """

    def __init__(self, spark: SparkSession, output: str, **settings: Any):
        self._spark = spark
        self._output = output
        self._number = int(last_matching_name(spark, f"{output}/_progress/[0-9]*") or 0)
        self._done = {
            name.removesuffix(".json")
            for name in list_matching_names(spark, self._record("*"))
        }
        if not self._continues(settings):
            self._number += 1
            self._done = set()
            self.step("settings", lambda: settings)

    def step(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the JSON-serializable result of ``compute``, reusing the saved result if the step is complete."""
        if name in self._done:
            return read_json(self._spark, self._record(name))
        result = compute()
        commit_json(self._spark, self._record(name), result)
        self._done.add(name)
        return result

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table ``output/name``, building and writing it first unless the step is complete."""
        schema = self.step(
            name,
            lambda: write_table(
                build(), self._output, name, partition_by
            ).schema.jsonValue(),
        )
        return self._spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{self._output}/{name}"
        )

    def finish(self) -> None:
        """Mark the run complete."""
        self.step("finished", lambda: True)

    def _continues(self, settings: dict[str, Any]) -> bool:
        if "settings" not in self._done or "finished" in self._done:
            return False
        return read_json(self._spark, self._record("settings")) == json.loads(
            json.dumps(settings)
        )

    def _record(self, name: str) -> str:
        return f"{self._output}/_progress/{self._number:08d}/{name}.json"
