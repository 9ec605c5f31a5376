"""Performance checks for splitting a table into replay deliveries. All test data is synthetic."""

from kilocast.streaming.replay import _with_delivery
from tests.support import collect_column, get_query_plan


def test_delivery_assignment_avoids_interpreted_lambda_functions(spark):
    input_df = spark.range(10).selectExpr("id", "nullif(id, 9) AS arrival")
    result_df = _with_delivery(input_df, "arrival", 3, ["id"])
    assert collect_column(result_df, "delivery", order_by="id") == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        0,
    ]
    assert "lambdafunction" not in get_query_plan(result_df)
