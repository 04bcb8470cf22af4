import random

import pyarrow.parquet as pq
import pytest

from daypart import schemas
from daypart.sources.inputs import InputTables
from tests.support import make_arrow_table, get_executed_plan


@pytest.mark.parametrize(("row_group_size", "is_shuffled"), [(2000, True), (10, False)])
def test_table_is_repartitioned_only_if_scan_is_not_splittable(
    spark, tmp_path, monkeypatch, row_group_size, is_shuffled
):
    monkeypatch.setattr("daypart.sources.inputs._SMALLEST_SPLIT_BYTES", 100)
    monkeypatch.setattr("daypart.sources.inputs._SMALLEST_TASK_BYTES", 100)
    rng = random.Random(0)
    arrow_table = make_arrow_table(
        schemas.RAW_TEXT, [(str(rng.random()),) for _ in range(2000)]
    )
    pq.write_table(
        arrow_table, tmp_path / "game_logs.parquet", row_group_size=row_group_size
    )
    logs_df = InputTables(spark, str(tmp_path)).spread("game_logs")
    assert logs_df.count() == 2000
    assert ("Exchange" in get_executed_plan(logs_df)) == (
        is_shuffled and spark.sparkContext.defaultParallelism > 1
    )
