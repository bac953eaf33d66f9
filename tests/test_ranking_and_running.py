"""Check rankings and running aggregates against a pure Python reference."""

from random import Random

import pytest
from pyspark.sql.functions import col, desc_nulls_last, floor

from tests.comparing import assert_rows_equal
from tests.making import make_df
from tillstream.operators.running import with_running_aggregates

_pick = Random(0).choice
ROWS = [
    (number, _pick([None, "a", "b", "b"]), _pick([None, -3, 0, 1, 1, 8]))
    for number in range(200)
]
RANKED_ROWS = sorted(ROWS, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, "number int, team string, score int")


def ranking_order():
    return [desc_nulls_last("score"), "number"]


@pytest.mark.parametrize(
    ("keys", "block_size"), [(["team"], 1), (["team"], 16), ([], 16)]
)
def test_running_aggregates_accumulate_across_blocks(rows, keys, block_size):
    def compute_expected_aggregates(number, team):
        scores = [
            row[2]
            for row in ROWS[: number + 1]
            if row[2] is not None and (row[1] == team or not keys)
        ]
        return (sum(scores), min(scores), max(scores)) if scores else (None, None, None)

    block_id = floor(col("number") / block_size)
    running_df = with_running_aggregates(
        rows,
        keys,
        ["number"],
        block_id,
        {"total": "score"},
        {"low": "score"},
        {"high": "score"},
    )
    assert_rows_equal(
        running_df, [(*row, *compute_expected_aggregates(*row[:2])) for row in ROWS]
    )
