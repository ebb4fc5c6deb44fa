import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from morrowcast import TrainingSettings
from morrowcast.plans.training import TrainingJob
from tests.builders import SALES, make_sales_df

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_bytes_are_limited_during_training(spark, folder, monkeypatch):
    spark, max_batch_bytes = spark.newSession(), []

    @arrow_udf("long")
    def get_batch_bytes(values: pa.Array) -> pa.Array:
        return pa.array([values.nbytes] * len(values))

    def fake_train(*_) -> None:
        blocks_df = spark.range(0, 1_000, 1, 1).selectExpr(
            "sequence(id, id + 4095) AS values"
        )
        max_batch_bytes.append(
            blocks_df.select(F.max(get_batch_bytes("values"))).first()[0]
        )

    monkeypatch.setattr(TrainingJob, "train", fake_train)
    TrainingJob(
        make_sales_df(spark, {"a": range(30)}),
        TrainingSettings(SALES, 2, ["SeasonalNaive"]),
        folder,
    ).train_all()
    assert (
        max_batch_bytes[0] < 9 << 20
        and spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    )
