"""What a session lends to a process that loads for it."""

from unittest.mock import MagicMock

from starmart.streaming.process import executors_lent


def test_executors_are_given_back_while_another_process_loads():
    spark = MagicMock()  # stands for a session on a cluster, which tests do not start
    spark.sparkContext.master = "spark://cluster:7077"
    spark.sparkContext.getConf().get.return_value = "false"
    cluster = spark.sparkContext._jsc.sc()
    held = cluster.getExecutorIds()
    held.isEmpty.return_value, held.size.return_value = False, 3
    with executors_lent(spark):
        assert cluster.requestTotalExecutors.call_args.args[0] == 0
        cluster.killExecutors.assert_called_once_with(held)
    assert cluster.requestTotalExecutors.call_args.args[0] == 3
